SELECT original,
       CASE WHEN pos = 1 THEN base_name ELSE base_name || '_' || CAST(pos AS VARCHAR) END AS normalized
FROM (
  SELECT original, base_name,
         row_number() OVER (PARTITION BY base_name ORDER BY CAST(original AS BLOB)) AS pos
  FROM (
    SELECT original,
           CASE WHEN t = '' THEN 'x' WHEN regexp_matches(t, '^[0-9]') THEN 'x' || t ELSE t END AS base_name
    FROM (
      SELECT original,
             regexp_replace(regexp_replace(lower(regexp_replace(original, '([a-z0-9])([A-Z])', '\1_\2', 'g')),
                                           '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS t
      FROM (SELECT DISTINCT original FROM (SELECT category AS original FROM rubric_key
                                           UNION ALL SELECT description FROM rubric_key) AS u
            WHERE original IS NOT NULL) AS d
    ) AS a
  ) AS b
) AS c

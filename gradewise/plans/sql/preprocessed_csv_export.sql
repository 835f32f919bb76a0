-- uses: batch_ratings, batch_grid
SELECT participant, event, trial, measure, description,
       CAST(CASE WHEN p2 - floor(p2) = 0.5 THEN 2 * round(p2 / 2) ELSE round(p2) END / 100 AS DOUBLE) AS points_scored,
       CAST(CASE WHEN w2 - floor(w2) = 0.5 THEN 2 * round(w2 / 2) ELSE round(w2) END / 100 AS DOUBLE) AS weight,
       CAST(CASE WHEN x2 - floor(x2) = 0.5 THEN 2 * round(x2 / 2) ELSE round(x2) END / 100 AS DOUBLE) AS weighted_raw
FROM (
  SELECT *, CAST(points_scored AS DECIMAL(20, 10)) * 100 AS p2, CAST(weight AS DECIMAL(20, 10)) * 100 AS w2,
         CAST(weighted_raw AS DECIMAL(20, 10)) * 100 AS x2
  FROM imputed_rounded
) AS r

SELECT rating_id, participant_name, room, description, result,
       CASE WHEN isnan(points_scored) THEN NULL ELSE points_scored END AS points_scored,
       grader_name, entered_at, notes, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY entered_at DESC NULLS LAST) AS pos,
         count(DISTINCT entered_at) OVER (PARTITION BY rating_id)
         + max(CASE WHEN entered_at IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY rating_id) AS versions
  FROM grader_ratings
) AS r WHERE pos = 1

SELECT grader_name, event, rows, scored, comments, rows - scored - comments AS other,
       (rows - scored) / rows AS non_scored_share
FROM (
  SELECT grader_name, string_split(participant_name, '_')[1] AS event, count(*) AS rows,
         count(*) FILTER (WHERE result = 'PointsBased' AND points_scored IS NOT NULL AND NOT isnan(points_scored)) AS scored,
         count(*) FILTER (WHERE result = 'Comment') AS comments
  FROM grader_ratings GROUP BY ALL
) AS g

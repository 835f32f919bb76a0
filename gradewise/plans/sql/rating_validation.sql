WITH items AS (
  SELECT description, count(category) = 0 AS retired, bool_or(measure = 'Task') AS task,
         bool_or(measure = 'Performance') AS perf
  FROM rubric_key GROUP BY description
),
r AS (
  SELECT 'grader_ratings' AS source, rating_id, participant_name, description, result,
         CASE WHEN isnan(points_scored) THEN NULL ELSE points_scored END AS s,
         coalesce(len(string_split(participant_name, '_')) = 3
                  AND string_split(participant_name, '_')[1] IN ('SH', 'STX', 'LFX')
                  AND length(string_split(participant_name, '_')[2]) > 0
                  AND string_split(participant_name, '_')[3] IN ('Trial1', 'Trial2', 'Trial3'), false) AS key_ok
  FROM grader_ratings
  UNION ALL
  SELECT 'cohort_ratings', rating_id, participant_name, description, result,
         CASE WHEN isnan(points_scored) THEN NULL ELSE points_scored END, true
  FROM cohort_ratings
),
j AS (
  SELECT r.*, i.description IS NOT NULL AS in_key, coalesce(i.retired, false) AS retired,
         coalesce(i.task, false) AS task, coalesce(i.perf, false) AS perf
  FROM r LEFT JOIN items AS i ON r.description IS NOT DISTINCT FROM i.description
)
SELECT source, rating_id, participant_name, description, 'bad_key' AS problem FROM j WHERE NOT key_ok
UNION ALL SELECT source, rating_id, participant_name, description, 'unknown_item' FROM j WHERE NOT in_key
UNION ALL SELECT source, rating_id, participant_name, description, 'retired_item' FROM j WHERE retired
UNION ALL SELECT source, rating_id, participant_name, description, 'missing_score' FROM j
  WHERE result = 'PointsBased' AND s IS NULL
UNION ALL SELECT source, rating_id, participant_name, description, 'out_of_range' FROM j
  WHERE result = 'PointsBased' AND ((task AND (s < 0 OR s > 2)) OR (perf AND (s < 0 OR s > 10)))
UNION ALL SELECT source, rating_id, participant_name, description, 'no_result' FROM j WHERE result IS NULL

-- uses: dashboard_ratings
SELECT event, measure, trial, grader_name, points_label, count, count / sum(count) OVER (PARTITION BY event, measure, trial, grader_name) AS percent
FROM (
  SELECT event, measure, trial, grader_name,
         regexp_replace(CAST(points_scored AS VARCHAR), '\.0$', '') AS points_label, count(*) AS count
  FROM dashboard_ratings GROUP BY ALL
) AS c

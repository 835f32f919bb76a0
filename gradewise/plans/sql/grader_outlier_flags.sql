-- uses: dashboard_ratings, grader_deviation
SELECT grader_name, event, measure, compared, mean_deviation, z, abs(z) > 2 AS flagged
FROM (
  SELECT *, CASE WHEN count(*) OVER b >= 3 AND stddev_samp(mean_deviation) OVER b > 1e-12
                 THEN (mean_deviation - avg(mean_deviation) OVER b) / stddev_samp(mean_deviation) OVER b END AS z
  FROM grader_deviation WHERE compared >= 30
  WINDOW b AS (PARTITION BY event, measure)
) AS s

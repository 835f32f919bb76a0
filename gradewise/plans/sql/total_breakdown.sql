-- uses: dashboard_ratings, weighted_totals
SELECT *, avg(points) OVER (PARTITION BY event, trial, measure, part) AS cohort_points,
       points - avg(points) OVER (PARTITION BY event, trial, measure, part) AS gap
FROM (
  SELECT t.participant, t.event, t.trial, t.measure, t.description AS part, any_value(t.c) AS score,
         CASE WHEN count(t.c * w.value) = count(*) THEN sum(t.c * w.value) END / 2 AS points
  FROM task_cells AS t
  LEFT JOIN scheme_weights AS w ON w.description IS NOT DISTINCT FROM t.description AND w.scheme = 'weight3'
  GROUP BY ALL
  UNION ALL
  SELECT participant, event, trial, measure, category, score,
         score / 10 / count(score) OVER (PARTITION BY participant, event, trial, measure)
  FROM (
    SELECT participant, event, trial, measure, category, median(points_scored) AS score
    FROM dashboard_ratings WHERE measure = 'Performance' GROUP BY ALL
  ) AS m
) AS parts

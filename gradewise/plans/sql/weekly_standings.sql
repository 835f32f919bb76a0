-- uses: dashboard_ratings
WITH weeks AS (
  SELECT DISTINCT date_trunc('week', entered_at) + INTERVAL 7 DAY AS week_end
  FROM (SELECT entered_at FROM grader_ratings UNION ALL SELECT entered_at FROM cohort_ratings)
  WHERE entered_at IS NOT NULL
),
known AS (
  SELECT w.week_end, d.* FROM weeks AS w JOIN dashboard_ratings AS d ON d.entered_at IS NULL OR d.entered_at < w.week_end
),
totals AS (
  SELECT week_end, participant, event, trial, measure,
         CASE WHEN count(c * weight) = count(*) THEN coalesce(sum(c * weight), 0) END / 2 AS point_total
  FROM (
    SELECT week_end, participant, event, trial, measure, description, avg(m) AS c
    FROM (SELECT week_end, participant, event, trial, measure, description, room, median(points_scored) AS m
          FROM known WHERE measure = 'Task' GROUP BY ALL)
    GROUP BY ALL
  ) AS cells
  LEFT JOIN (SELECT description, CASE WHEN NOT isnan(weight3) THEN weight3 END AS weight FROM item_weights
             WHERE weight1 IS NOT NULL AND NOT isnan(weight1)) USING (description)
  GROUP BY ALL
  UNION ALL
  SELECT week_end, participant, event, trial, measure, avg(m) / 10
  FROM (SELECT week_end, participant, event, trial, measure, category, median(points_scored) AS m
        FROM known WHERE measure = 'Performance' GROUP BY ALL)
  GROUP BY ALL
)
SELECT week_end, participant, event, trial, measure, point_total, rank, cohort_size, rank = 1 AS is_leader
FROM (
  SELECT *, CAST(CASE WHEN point_total IS NOT NULL
                 THEN rank() OVER (cohort ORDER BY round(point_total, 9) DESC NULLS LAST)
                      + (count(*) OVER (PARTITION BY week_end, event, measure, trial, round(point_total, 9)) - 1) / 2.0
                 ELSE count(point_total) OVER cohort
                      + row_number() OVER (PARTITION BY week_end, event, measure, trial, point_total IS NULL
                                           ORDER BY participant) END AS DOUBLE) AS rank,
         count(DISTINCT coalesce(participant, chr(0))) OVER cohort AS cohort_size
  FROM totals
  WINDOW cohort AS (PARTITION BY week_end, event, measure, trial)
)

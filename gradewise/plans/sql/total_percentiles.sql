-- uses: dashboard_ratings, weighted_totals
SELECT participant, event, trial, measure, point_total,
       CASE WHEN point_total IS NULL THEN NULL
            WHEN count(point_total) OVER g = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY event, measure, trial ORDER BY round(point_total, 9) ASC NULLS LAST) - 1)
                 / (count(point_total) OVER g - 1)
       END AS percentile
FROM weighted_totals WHERE scheme = 'weight3'
WINDOW g AS (PARTITION BY event, measure, trial)

-- uses: dashboard_ratings, weighted_totals
SELECT event, measure, trial, count(*) AS participants, count(*) FILTER (WHERE point_total IS NULL) AS null_totals,
       avg(point_total) AS mean_total, median(point_total) AS median_total, min(point_total) AS min_total,
       max(point_total) AS max_total, stddev_samp(point_total) AS sd_total
FROM weighted_totals WHERE scheme = 'weight3' GROUP BY event, measure, trial

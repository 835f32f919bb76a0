-- uses: dashboard_ratings, consensus
SELECT event, measure, category, description, count(*) AS units, avg(c) AS mean_score, stddev_samp(c) AS sd_score,
       min(c) AS min_score, max(c) AS max_score,
       avg(CASE WHEN c = CASE measure WHEN 'Task' THEN 2.0 WHEN 'Performance' THEN 10.0 END THEN 1.0 ELSE 0.0 END) AS share_at_max
FROM consensus WHERE c IS NOT NULL GROUP BY event, measure, category, description

-- uses: latency
SELECT grader_name, count(*) AS ratings, quantile_cont(hours_late, 0.5) AS median_hours,
       quantile_cont(hours_late, 0.9) AS p90_hours, max(hours_late) AS max_hours,
       avg(CASE WHEN hours_late > 24 THEN 1.0 ELSE 0.0 END) AS late_share
FROM latency GROUP BY grader_name

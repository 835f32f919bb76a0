-- uses: dashboard_ratings, consensus, standardized
SELECT participant, event, trial, measure,
       count(*) FILTER (WHERE score < -0.5) AS low,
       count(*) FILTER (WHERE score >= -0.5 AND score <= 0.5) AS ave,
       count(*) FILTER (WHERE score > 0.5) AS high,
       count(*) AS items
FROM standardized GROUP BY participant, event, trial, measure

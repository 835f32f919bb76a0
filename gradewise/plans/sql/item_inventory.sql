-- uses: dashboard_ratings, consensus, standardized
SELECT event, measure, category, count(DISTINCT description) AS items
FROM standardized GROUP BY event, measure, category

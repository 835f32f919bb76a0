-- uses: dashboard_ratings, consensus, standardized
SELECT * FROM standardized

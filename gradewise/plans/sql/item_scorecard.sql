-- uses: dashboard_ratings, consensus, standardized, item_scorecard
SELECT * FROM item_scorecard

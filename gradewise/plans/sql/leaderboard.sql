-- uses: dashboard_ratings, weighted_totals, leaderboard
SELECT * FROM leaderboard

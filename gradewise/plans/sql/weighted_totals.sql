-- uses: dashboard_ratings, weighted_totals
SELECT scheme, participant, event, trial, measure, point_total FROM weighted_totals

-- uses: dashboard_ratings, weighted_totals
SELECT participant, event, trial, measure, point_total FROM weighted_totals WHERE scheme = 'weight3'

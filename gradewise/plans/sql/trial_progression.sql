-- uses: dashboard_ratings, weighted_totals
SELECT participant, event, measure,
       max(point_total) FILTER (WHERE trial = 'Trial1') AS total_trial1,
       max(point_total) FILTER (WHERE trial = 'Trial2') AS total_trial2,
       max(point_total) FILTER (WHERE trial = 'Trial3') AS total_trial3,
       max(point_total) FILTER (WHERE trial = 'Trial3') - max(point_total) FILTER (WHERE trial = 'Trial1') AS change
FROM weighted_totals WHERE scheme = 'weight3' GROUP BY participant, event, measure

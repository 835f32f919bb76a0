-- uses: dashboard_ratings, weighted_totals
SELECT scheme, participant, event, trial, measure, point_total FROM weighted_totals
UNION ALL
SELECT scheme, 'event_ave', event, trial, measure,
       CASE WHEN count(point_total) = count(*) THEN avg(point_total) END
FROM weighted_totals GROUP BY scheme, event, trial, measure

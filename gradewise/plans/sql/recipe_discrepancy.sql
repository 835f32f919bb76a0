-- uses: dashboard_ratings, weighted_totals, batch_ratings, batch_grid, batch_totals
SELECT coalesce(d.participant, b.participant) AS participant, coalesce(d.event, b.event) AS event,
       coalesce(d.trial, b.trial) AS trial, coalesce(d.measure, b.measure) AS measure,
       d.point_total AS dashboard_total, b.point_total AS batch_total, b.point_total - d.point_total AS difference
FROM (SELECT * FROM weighted_totals WHERE scheme = 'weight3') AS d
FULL OUTER JOIN batch_totals AS b
  ON d.participant IS NOT DISTINCT FROM b.participant AND d.event IS NOT DISTINCT FROM b.event
 AND d.trial IS NOT DISTINCT FROM b.trial AND d.measure IS NOT DISTINCT FROM b.measure

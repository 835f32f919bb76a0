-- uses: dashboard_ratings, weighted_totals
SELECT r.company, t.event, t.measure, t.trial, count(DISTINCT t.participant) AS squads,
       count(DISTINCT t.participant) FILTER (WHERE t.point_total IS NOT NULL) AS scored,
       avg(t.point_total) AS mean_total, max(t.point_total) AS best_total
FROM weighted_totals AS t JOIN squad_roster AS r ON t.participant = r.participant
WHERE t.scheme = 'weight3'
GROUP BY r.company, t.event, t.measure, t.trial

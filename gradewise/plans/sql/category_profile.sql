-- uses: dashboard_ratings, consensus, standardized
SELECT s.participant, s.event, s.measure, CASE WHEN l.category_order IS NOT NULL THEN s.category END AS category,
       min(l.category_order) AS category_order, s.trial, avg(s.score) AS score
FROM standardized AS s
LEFT JOIN (SELECT category, min(category_order) AS category_order FROM rubric_key
           WHERE category IS NOT NULL AND category_order IS NOT NULL GROUP BY category) AS l
  ON s.category IS NOT DISTINCT FROM l.category
GROUP BY s.participant, s.event, s.measure, CASE WHEN l.category_order IS NOT NULL THEN s.category END, s.trial

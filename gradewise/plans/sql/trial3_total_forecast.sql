-- uses: dashboard_ratings, weighted_totals
WITH prog AS (
  SELECT participant, event, measure,
         max(point_total) FILTER (WHERE trial = 'Trial1') AS x1,
         max(point_total) FILTER (WHERE trial = 'Trial2') AS x2,
         max(point_total) FILTER (WHERE trial = 'Trial3') AS y
  FROM weighted_totals WHERE scheme = 'weight3' GROUP BY participant, event, measure
),
s AS (
  SELECT event, measure, CAST(count(*) AS DOUBLE) AS n, sum(x1) AS a, sum(x2) AS b, sum(x1 * x1) AS aa,
         sum(x2 * x2) AS bb, sum(x1 * x2) AS ab, sum(y) AS sy, sum(x1 * y) AS ay, sum(x2 * y) AS by_
  FROM prog WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL GROUP BY event, measure
),
d AS (
  SELECT *,
         n * (aa * bb - ab * ab) - a * (a * bb - ab * b) + b * (a * ab - aa * b) AS det,
         sy * (aa * bb - ab * ab) - a * (ay * bb - ab * by_) + b * (ay * ab - aa * by_) AS d0,
         n * (ay * bb - ab * by_) - sy * (a * bb - ab * b) + b * (a * by_ - ay * b) AS d1,
         n * (aa * by_ - ay * ab) - a * (a * by_ - ay * b) + sy * (a * ab - aa * b) AS d2
  FROM s
)
SELECT p.participant, p.event, p.measure, d0 / det + d1 / det * p.x1 + d2 / det * p.x2 AS predicted_trial3,
       CAST(n AS BIGINT) AS training_rows
FROM prog AS p JOIN d ON p.event IS NOT DISTINCT FROM d.event AND p.measure IS NOT DISTINCT FROM d.measure
WHERE p.x1 IS NOT NULL AND p.x2 IS NOT NULL AND p.y IS NULL AND d.n >= 4
  AND abs(d.det) > 1e-9 * pow(greatest(d.n, abs(d.aa), abs(d.bb), 1e-300), 3)

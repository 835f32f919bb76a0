-- uses: dashboard_ratings, weighted_totals, leaderboard
WITH board AS (
  SELECT * FROM leaderboard WHERE scheme = 'weight3' AND point_total IS NOT NULL
),
present AS (
  SELECT participant, event, trial, measure, grader_name, count(*) AS ratings
  FROM dashboard_ratings WHERE points_scored IS NOT NULL GROUP BY ALL
),
-- All scores of a unit once per grader left out; `own` marks that grader's.
scores AS (
  SELECT p.grader_name AS without, d.grader_name = p.grader_name AS own, d.participant, d.event, d.trial, d.measure,
         CASE WHEN d.measure = 'Task' THEN d.description ELSE d.category END AS part,
         CASE WHEN d.measure = 'Task' THEN d.room END AS room, d.points_scored AS v
  FROM present AS p JOIN dashboard_ratings AS d
    ON d.participant IS NOT DISTINCT FROM p.participant AND d.event IS NOT DISTINCT FROM p.event
   AND d.trial IS NOT DISTINCT FROM p.trial AND d.measure = p.measure
  WHERE d.points_scored IS NOT NULL
),
parts AS (
  SELECT without, participant, event, trial, measure, part, coalesce(avg(others), avg(everyone)) AS v
  FROM (SELECT without, participant, event, trial, measure, part, room, median(v) AS everyone,
               median(v) FILTER (WHERE NOT own) AS others
        FROM scores GROUP BY ALL)
  GROUP BY ALL
),
changed AS (
  SELECT without, participant, event, trial, measure,
         CASE WHEN measure = 'Task' THEN sum(v * weight3) / 2 ELSE avg(v) / 10 END AS total_without
  FROM parts LEFT JOIN item_weights ON part = description
  GROUP BY without, participant, event, trial, measure
)
SELECT r.participant, r.event, r.trial, r.measure, r.grader_name, r.ratings, r.point_total, r.total_without,
       r.point_total - r.total_without AS shift, r.rank,
       CAST(1 + count(*) FILTER (WHERE round(o.point_total, 9) > round(r.total_without, 9))
            + count(*) FILTER (WHERE round(o.point_total, 9) = round(r.total_without, 9)) / 2.0 AS DOUBLE) AS rank_without
FROM (
  SELECT b.participant, b.event, b.trial, b.measure, p.grader_name, p.ratings, b.point_total, c.total_without, b.rank
  FROM board AS b
  JOIN present AS p ON p.participant IS NOT DISTINCT FROM b.participant AND p.event IS NOT DISTINCT FROM b.event
   AND p.trial IS NOT DISTINCT FROM b.trial AND p.measure = b.measure
  JOIN changed AS c ON c.participant IS NOT DISTINCT FROM b.participant AND c.event IS NOT DISTINCT FROM b.event
   AND c.trial IS NOT DISTINCT FROM b.trial AND c.measure = b.measure AND c.without = p.grader_name
) AS r
LEFT JOIN board AS o
  ON o.event IS NOT DISTINCT FROM r.event AND o.trial IS NOT DISTINCT FROM r.trial AND o.measure = r.measure
 AND o.participant IS DISTINCT FROM r.participant
GROUP BY r.participant, r.event, r.trial, r.measure, r.grader_name, r.ratings, r.point_total, r.total_without, r.rank

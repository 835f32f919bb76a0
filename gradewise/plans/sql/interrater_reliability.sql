-- uses: dashboard_ratings
WITH graded AS (
  SELECT event, measure, description, participant, trial, room, grader_name, median(points_scored) AS v
  FROM dashboard_ratings WHERE points_scored IS NOT NULL GROUP BY ALL
),
valued AS (
  SELECT *, count(*) OVER (PARTITION BY event, measure, description, participant, trial, room) AS m,
         row_number() OVER () AS i
  FROM graded
),
pairs AS (
  SELECT a.event, a.measure, a.description, (a.v - b.v) ** 2 AS d, a.m,
         a.participant IS NOT DISTINCT FROM b.participant AND a.trial IS NOT DISTINCT FROM b.trial
           AND a.room IS NOT DISTINCT FROM b.room AS one_case
  FROM valued AS a JOIN valued AS b
    ON a.event IS NOT DISTINCT FROM b.event AND a.measure IS NOT DISTINCT FROM b.measure
   AND a.description = b.description AND a.i <> b.i
  WHERE a.m >= 2 AND b.m >= 2
),
sizes AS (
  SELECT event, measure, description, CAST(round(sum(1.0 / m)) AS BIGINT) AS cases, count(*) AS ratings
  FROM valued WHERE m >= 2 GROUP BY ALL
)
SELECT s.event, s.measure, s.description, s.cases, s.ratings,
       1 - sum(CASE WHEN one_case THEN d / (m - 1) ELSE 0 END) / s.ratings / nullif(avg(d), 0) AS alpha
FROM sizes AS s JOIN pairs AS p
  ON s.event IS NOT DISTINCT FROM p.event AND s.measure IS NOT DISTINCT FROM p.measure AND s.description = p.description
GROUP BY s.event, s.measure, s.description, s.cases, s.ratings

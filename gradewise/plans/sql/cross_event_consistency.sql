-- uses: batch_ratings, batch_grid, batch_totals
WITH wide AS (
  SELECT participant,
         max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial1') AS sh1,
         max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial2') AS sh2,
         max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial3') AS sh3,
         max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial1') AS stx1,
         max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial2') AS stx2,
         max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial3') AS stx3
  FROM composite GROUP BY participant HAVING bool_or(event = 'SH')
),
long AS (
  SELECT 'Trial1' AS trial, sh1 AS a, stx1 AS b FROM wide
  UNION ALL SELECT 'Trial2', sh2, stx2 FROM wide
  UNION ALL SELECT 'Trial3', sh3, stx3 FROM wide
),
pairs AS (SELECT trial, a, b FROM long WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT t.trial, CAST(coalesce(s.pairs, 0) AS BIGINT) AS pairs, s.correlation
FROM (VALUES ('Trial1'), ('Trial2'), ('Trial3')) AS t(trial)
LEFT JOIN (
  SELECT trial, count(*) AS pairs,
         CASE WHEN count(*) >= 3 AND var_samp(a) > 1e-12 AND var_samp(b) > 1e-12 THEN corr(a, b) END AS correlation
  FROM pairs GROUP BY trial
) AS s ON s.trial = t.trial

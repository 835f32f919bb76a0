-- uses: batch_ratings, batch_grid
SELECT participant, event, measure,
       CAST(nullif(count(*) FILTER (WHERE trial = 'Trial1'), 0) AS BIGINT) AS Trial1,
       CAST(nullif(count(*) FILTER (WHERE trial = 'Trial2'), 0) AS BIGINT) AS Trial2,
       CAST(nullif(count(*) FILTER (WHERE trial = 'Trial3'), 0) AS BIGINT) AS Trial3
FROM imputed_rounded GROUP BY participant, event, measure

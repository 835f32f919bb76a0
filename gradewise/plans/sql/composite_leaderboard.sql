-- uses: batch_ratings, batch_grid, batch_totals
SELECT participant, event, trial, composite,
       CAST(CASE WHEN composite IS NOT NULL
            THEN rank() OVER (PARTITION BY event, trial ORDER BY round(composite, 9) DESC NULLS LAST)
                 + (count(*) OVER (PARTITION BY event, trial, round(composite, 9)) - 1) / 2.0
            ELSE count(composite) OVER (PARTITION BY event, trial)
                 + row_number() OVER (PARTITION BY event, trial, composite IS NULL ORDER BY participant)
       END AS DOUBLE) AS rank
FROM composite

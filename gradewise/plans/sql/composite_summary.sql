-- uses: batch_ratings, batch_grid, batch_totals
SELECT participant,
       max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial1') AS SH_Trial1,
       max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial2') AS SH_Trial2,
       max(composite) FILTER (WHERE event = 'SH' AND trial = 'Trial3') AS SH_Trial3,
       max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial1') AS STX_Trial1,
       max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial2') AS STX_Trial2,
       max(composite) FILTER (WHERE event = 'STX' AND trial = 'Trial3') AS STX_Trial3
FROM composite GROUP BY participant HAVING bool_or(event = 'SH')

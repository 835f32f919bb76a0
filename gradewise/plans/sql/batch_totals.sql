-- uses: batch_ratings, batch_grid, batch_totals
SELECT * FROM batch_totals

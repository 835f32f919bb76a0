-- uses: batch_ratings, batch_grid
SELECT participant, event, trial, measure, description,
       CASE WHEN has_rows THEN 'all_null' ELSE 'absent' END AS reason, f AS fill
FROM batch_grid WHERE c IS NULL

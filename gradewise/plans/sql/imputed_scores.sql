-- uses: batch_ratings, batch_grid
SELECT participant, event, trial, measure, description, points_scored, weight, weighted_raw, imputed
FROM imputed_rounded

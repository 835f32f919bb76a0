-- uses: batch_ratings
SELECT participant, event, trial, measure, description, grader_name, points_scored FROM batch_ratings

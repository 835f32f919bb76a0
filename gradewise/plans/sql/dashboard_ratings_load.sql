-- uses: dashboard_ratings
SELECT participant, event, trial, room, measure, category, description, points_scored, grader_name, feature
FROM dashboard_ratings

-- uses: dashboard_ratings
SELECT participant, event, trial, measure, description, count(*) AS ratings, count(DISTINCT grader_name) AS graders,
       min(points_scored) AS min_score, max(points_scored) AS max_score, max(points_scored) - min(points_scored) AS score_range
FROM dashboard_ratings WHERE points_scored IS NOT NULL GROUP BY ALL

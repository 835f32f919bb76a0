SELECT 'grader_ratings' AS source, rating_id, entered_at, participant_name, grader_name, count(*) AS copies
FROM grader_ratings
GROUP BY rating_id, participant_name, room, description, result, points_scored, grader_name, entered_at, notes
HAVING count(*) > 1
UNION ALL
SELECT 'cohort_ratings', rating_id, entered_at, participant_name, grader_name, count(*)
FROM cohort_ratings
GROUP BY rating_id, participant_name, description, result, points_scored, grader_name, entered_at
HAVING count(*) > 1

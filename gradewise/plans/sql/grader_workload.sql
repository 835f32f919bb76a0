SELECT grader_name, CAST(timezone('UTC', entered_at) AS DATE) AS entry_date, count(*) AS rows,
       count(DISTINCT participant_name) AS units, count(*) FILTER (WHERE result = 'PointsBased') AS scored
FROM (SELECT grader_name, entered_at, participant_name, result FROM grader_ratings
      UNION ALL SELECT grader_name, entered_at, participant_name, result FROM cohort_ratings) AS r
GROUP BY grader_name, CAST(timezone('UTC', entered_at) AS DATE)

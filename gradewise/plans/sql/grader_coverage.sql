-- uses: dashboard_ratings
SELECT d.grader_name, d.units, d.participants, d.events, d.ratings, t.first_entry, t.last_entry
FROM (
  SELECT grader_name, count(DISTINCT {'p': participant, 'e': event, 't': trial}) AS units,
         count(DISTINCT participant) AS participants, count(DISTINCT event) AS events, count(points_scored) AS ratings
  FROM dashboard_ratings GROUP BY grader_name
) AS d
LEFT JOIN (
  SELECT grader_name, min(entered_at) AS first_entry, max(entered_at) AS last_entry
  FROM (SELECT grader_name, entered_at FROM grader_ratings UNION ALL SELECT grader_name, entered_at FROM cohort_ratings) AS u
  GROUP BY grader_name
) AS t ON d.grader_name IS NOT DISTINCT FROM t.grader_name

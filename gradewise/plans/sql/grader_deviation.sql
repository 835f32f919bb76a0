-- uses: dashboard_ratings, grader_deviation
SELECT * FROM grader_deviation

-- uses: latency
SELECT rating_id, participant_name, grader_name, entered_at, closes_at, hours_late FROM latency WHERE hours_late > 24

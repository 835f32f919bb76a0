SELECT rating_id, participant_name, room, description, result,
       CASE WHEN isnan(points_scored) THEN NULL ELSE points_scored END AS points_scored,
       grader_name, entered_at, notes,
       string_split(participant_name, '_')[1] AS event, string_split(participant_name, '_')[2] AS participant,
       string_split(participant_name, '_')[3] AS trial,
       coalesce(len(string_split(participant_name, '_')) = 3
                AND string_split(participant_name, '_')[1] IN ('SH', 'STX', 'LFX')
                AND length(string_split(participant_name, '_')[2]) > 0
                AND string_split(participant_name, '_')[3] IN ('Trial1', 'Trial2', 'Trial3'), false) AS key_ok
FROM grader_ratings

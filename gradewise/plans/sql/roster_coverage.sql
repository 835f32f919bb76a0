WITH rated AS (
  SELECT DISTINCT string_split(participant_name, '_')[2] AS participant, string_split(participant_name, '_')[1] AS event,
         string_split(participant_name, '_')[3] AS trial
  FROM grader_ratings
  WHERE result = 'PointsBased' AND len(string_split(participant_name, '_')) = 3
    AND string_split(participant_name, '_')[1] IN ('SH', 'STX')
    AND length(string_split(participant_name, '_')[2]) > 0
    AND string_split(participant_name, '_')[3] IN ('Trial1', 'Trial2', 'Trial3')
),
per AS (SELECT participant, count(*) AS rated_units, bool_or(event = 'SH') AS has_sh FROM rated GROUP BY participant)
SELECT coalesce(r.participant, p.participant) AS participant, r.company, r.participant IS NOT NULL AS listed,
       CAST(coalesce(p.rated_units, 0) AS BIGINT) AS rated_units, CAST(6 - coalesce(p.rated_units, 0) AS BIGINT) AS missing_units,
       coalesce(p.has_sh, false) AS has_sh
FROM squad_roster AS r FULL OUTER JOIN per AS p ON r.participant IS NOT DISTINCT FROM p.participant

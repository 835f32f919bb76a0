SELECT event, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE result = 'PointsBased' AND points_scored IS NOT NULL AND NOT isnan(points_scored)) AS scored
FROM (SELECT string_split(participant_name, '_')[1] AS event, CAST(floor(epoch(entered_at) / 3600) AS BIGINT) AS h,
             result, points_scored
      FROM grader_ratings WHERE entered_at IS NOT NULL) AS r
GROUP BY event, h

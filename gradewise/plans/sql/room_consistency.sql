-- uses: dashboard_ratings
SELECT room, measure, count(*) AS cells, avg(room_median - consensus) AS mean_difference,
       avg(abs(room_median - consensus)) AS mean_abs_difference
FROM (
  SELECT *, avg(room_median) OVER (PARTITION BY participant, trial, measure, description) AS consensus
  FROM (
    SELECT participant, trial, measure, description, room, median(points_scored) AS room_median
    FROM dashboard_ratings WHERE event = 'SH' GROUP BY participant, trial, measure, description, room
  ) AS m
) AS c
WHERE room_median IS NOT NULL GROUP BY room, measure

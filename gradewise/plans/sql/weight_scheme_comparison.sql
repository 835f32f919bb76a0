-- uses: dashboard_ratings, weighted_totals, leaderboard
SELECT participant, event, trial, total_weight1, total_weight2, total_weight3, rank_weight1, rank_weight2, rank_weight3,
       CASE WHEN total_weight1 IS NOT NULL AND total_weight2 IS NOT NULL AND total_weight3 IS NOT NULL
            THEN list_max([rank_weight1, rank_weight2, rank_weight3]) - list_min([rank_weight1, rank_weight2, rank_weight3])
       END AS rank_shift
FROM (
  SELECT participant, event, trial,
         max(point_total) FILTER (WHERE scheme = 'weight1') AS total_weight1,
         max(point_total) FILTER (WHERE scheme = 'weight2') AS total_weight2,
         max(point_total) FILTER (WHERE scheme = 'weight3') AS total_weight3,
         max(rank) FILTER (WHERE scheme = 'weight1') AS rank_weight1,
         max(rank) FILTER (WHERE scheme = 'weight2') AS rank_weight2,
         max(rank) FILTER (WHERE scheme = 'weight3') AS rank_weight3
  FROM leaderboard WHERE measure = 'Task' GROUP BY participant, event, trial
) AS w

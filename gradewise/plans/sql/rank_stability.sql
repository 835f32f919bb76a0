-- uses: dashboard_ratings, weighted_totals, leaderboard
SELECT participant, event, measure, rank_trial1, rank_trial2, rank_trial3,
       list_min([rank_trial1, rank_trial2, rank_trial3]) AS best_rank,
       list_max([rank_trial1, rank_trial2, rank_trial3]) AS worst_rank,
       CAST((rank_trial1 IS NOT NULL)::INT + (rank_trial2 IS NOT NULL)::INT + (rank_trial3 IS NOT NULL)::INT AS BIGINT) AS trials
FROM (
  SELECT participant, event, measure,
         max(rank) FILTER (WHERE trial = 'Trial1') AS rank_trial1,
         max(rank) FILTER (WHERE trial = 'Trial2') AS rank_trial2,
         max(rank) FILTER (WHERE trial = 'Trial3') AS rank_trial3
  FROM leaderboard WHERE scheme = 'weight3' AND point_total IS NOT NULL GROUP BY participant, event, measure
) AS w

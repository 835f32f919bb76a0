-- uses: dashboard_ratings, consensus, standardized
SELECT participant, event, measure,
       max(category) FILTER (WHERE best = 1) AS strongest, max(m) FILTER (WHERE best = 1) AS strongest_score,
       max(category) FILTER (WHERE worst = 1) AS weakest, max(m) FILTER (WHERE worst = 1) AS weakest_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY participant, event, measure ORDER BY m DESC, category ASC NULLS LAST) AS best,
         row_number() OVER (PARTITION BY participant, event, measure ORDER BY m ASC, category ASC NULLS LAST) AS worst
  FROM (SELECT participant, event, measure, category, avg(score) AS m FROM standardized
        GROUP BY participant, event, measure, category) AS a
) AS r
GROUP BY participant, event, measure

-- uses: dashboard_ratings, consensus, standardized, item_scorecard
SELECT CAST(row_number() OVER (ORDER BY w.feature ASC NULLS LAST, s.participant ASC NULLS LAST, s.event ASC NULLS LAST,
                                s.category ASC NULLS LAST, s.rank ASC NULLS LAST, s.description ASC NULLS LAST) AS BIGINT)
         AS row_number,
       s.participant, s.event, s.measure, s.category, s.description, s.trial1, s.trial2, s.trial3, s.overall, s.rank
FROM item_scorecard AS s
LEFT JOIN item_weights AS w ON s.description IS NOT DISTINCT FROM w.description

WITH k AS (
  SELECT description, count(*) AS key_rows,
         CASE WHEN count(measure) = count(*) AND min(measure) = max(measure) THEN min(measure) END AS measure,
         CASE WHEN count(category) = count(*) AND min(category) = max(category) THEN min(category) END AS category,
         CASE WHEN count(category_order) = count(*) AND min(category_order) = max(category_order) THEN min(category_order) END AS category_order,
         CASE WHEN count(feature) = count(*) AND min(feature) = max(feature) THEN min(feature) END AS feature,
         count(category) = 0 AS all_null_category
  FROM rubric_key GROUP BY description
),
w AS (
  SELECT description, CASE WHEN isnan(weight1) THEN NULL ELSE weight1 END AS weight1,
         CASE WHEN isnan(weight2) THEN NULL ELSE weight2 END AS weight2,
         CASE WHEN isnan(weight3) THEN NULL ELSE weight3 END AS weight3
  FROM item_weights
)
SELECT coalesce(k.description, w.description) AS description, CAST(coalesce(k.key_rows, 0) AS BIGINT) AS key_rows,
       k.measure, k.category, k.category_order, k.feature, w.weight1, w.weight2, w.weight3,
       coalesce(k.key_rows, 0) > 0 AS in_key, w.description IS NOT NULL AS has_weights,
       coalesce(k.key_rows, 0) > 0 AND coalesce(k.all_null_category, false) AS retired,
       w.description IS NOT NULL AND w.weight1 IS NULL AND (w.weight2 IS NOT NULL OR w.weight3 IS NOT NULL) AS weight_gated,
       coalesce(k.measure = 'Task', false) AND w.description IS NULL AS task_without_weights
FROM k FULL OUTER JOIN w ON k.description IS NOT DISTINCT FROM w.description

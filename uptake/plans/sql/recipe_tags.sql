-- Distinct execution-tag lists per foundation recipe, target tenant and billing id.
WITH d AS (
  SELECT DISTINCT recipe_name, target_tenant, customer_billing_id, recipe_execution_tags AS t
  FROM builds WHERE wd_event_date IS NOT NULL AND build_type = 'Foundation Tenant Build'
)
SELECT recipe_name, target_tenant, customer_billing_id, list(t ORDER BY t NULLS FIRST) AS recipe_tags
FROM d GROUP BY ALL

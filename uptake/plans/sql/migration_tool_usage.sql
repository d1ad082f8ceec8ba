-- Distinct accounts and tools behind customer-run pushes in [2023-12-01, 2024-12-01).
WITH p AS (
  SELECT DISTINCT cc_billing_id, source_object_id AS s FROM migrations
  WHERE wd_event_date >= '2023-12-01' AND wd_event_date < '2024-12-01'
    AND event_type = 'push_migration' AND user_type = 'Customer' AND source_object_type = 'Materialized Scope'
    AND cc_billing_id IS NOT NULL
), si AS (
  SELECT * FROM scope_inputs WHERE wd_event_date >= '2023-12-01' AND wd_event_date < '2024-12-01'
), sc AS (
  SELECT * FROM scopes WHERE wd_event_date >= '2023-12-01' AND wd_event_date < '2024-12-01'
), t AS (
  SELECT p.cc_billing_id,
         CASE si.input_type WHEN 'Change Tracker Scope' THEN 'Change Tracker'
                            WHEN 'Tenant Compare Scope' THEN 'Tenant Compare' ELSE si.input_type END AS tool_type
  FROM p JOIN si ON si.scope_external_id = p.s WHERE si.input_type IS NOT NULL
  UNION
  SELECT p.cc_billing_id, 'Adhoc Scope' FROM p
  WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.scope_external_id = p.s)
     OR EXISTS (SELECT 1 FROM sc WHERE sc.scope_external_id = p.s
                AND (sc.scope_selection_type IS NULL
                     OR sc.scope_selection_type IN ('Manual Selection Type', 'Union Selection Type')))
)
SELECT DISTINCT a.sf_account_id, t.tool_type
FROM t JOIN accounts a ON a.billing_id = t.cc_billing_id WHERE a.sf_account_id IS NOT NULL

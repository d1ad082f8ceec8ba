-- Windowed materialized-scope pushes not covered by a windowed tool event or ad hoc scope.
WITH pushes AS (
  SELECT * FROM migrations
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND time >= TIMESTAMP '2024-06-01' AND time < TIMESTAMP '2024-12-16'
    AND event_type = 'push_migration' AND source_object_type = 'Materialized Scope'
), wids AS (
  SELECT change_tracker_wid AS w FROM tracker_events
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND time >= TIMESTAMP '2024-06-01' AND time < TIMESTAMP '2024-12-16'
  UNION
  SELECT tenant_compare_scope_wid FROM compare_events
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND time >= TIMESTAMP '2024-06-01' AND time < TIMESTAMP '2024-12-16'
), covered AS (
  SELECT scope_external_id AS s FROM scope_inputs WHERE input_id IS NOT NULL AND input_id IN (SELECT w FROM wids)
  UNION
  SELECT scope_external_id FROM scopes
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND time >= TIMESTAMP '2024-06-01' AND time < TIMESTAMP '2024-12-16'
    AND scope_external_id NOT IN (SELECT scope_external_id FROM scope_inputs
                                  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16')
)
SELECT DISTINCT p.event_id, p.migration_id, p.cc_tenant,
       CASE WHEN EXISTS (SELECT 1 FROM scope_inputs b WHERE b.scope_external_id = p.source_object_id AND b.input_type = 'Change Tracker Scope') THEN 'CT'
            WHEN EXISTS (SELECT 1 FROM scope_inputs b WHERE b.scope_external_id = p.source_object_id AND b.input_type = 'Tenant Compare Scope') THEN 'TC'
            ELSE 'AS' END AS tool
FROM pushes p WHERE p.source_object_id NOT IN (SELECT s FROM covered)

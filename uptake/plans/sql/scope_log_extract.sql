-- Scope log reporting columns for partitions in [2022-12-01, 2024-12-20).
SELECT wd_event_date, wd_env, tenant_name, user_type, scope_id, scope_external_id, scope_selection_type, time
FROM scopes
WHERE wd_event_date >= '2022-12-01' AND wd_event_date < '2024-12-20'

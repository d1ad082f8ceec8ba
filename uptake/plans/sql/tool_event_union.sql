-- Both tool logs as one table with a tool tag and padded instance columns.
SELECT 'CT' AS tool, time, tenant, user_type, change_tracker_wid, CAST(NULL AS VARCHAR) AS tenant_compare_scope_wid, wd_event_date
FROM tracker_events
UNION ALL
SELECT 'TC', time, tenant, user_type, NULL, tenant_compare_scope_wid, wd_event_date
FROM compare_events

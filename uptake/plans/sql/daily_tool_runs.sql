-- Runs, instances and tenants per tool and day partition in [2024-07-01, 2025-01-01).
WITH logs AS (
  SELECT 'CT' AS tool, wd_event_date, change_tracker_wid AS instance, tenant, time FROM tracker_events
  UNION ALL
  SELECT 'TC', wd_event_date, tenant_compare_scope_wid, tenant, time FROM compare_events
)
SELECT tool, wd_event_date, count(*) AS runs, count(DISTINCT instance) AS instances,
       count(DISTINCT lower(trim(tenant))) AS tenants
FROM logs
WHERE wd_event_date >= '2024-07-01' AND wd_event_date < '2025-01-01'
  AND time >= TIMESTAMP '2024-07-01' AND time < TIMESTAMP '2025-01-01'
GROUP BY tool, wd_event_date

-- First active and first migrated half-month per billing id and user type, from the tool activity.
WITH ta AS (
WITH br AS (
  SELECT * FROM scope_inputs WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
), pushed AS (
  SELECT DISTINCT source_object_id AS s FROM migrations
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND event_type = 'push_migration' AND event_id IS NOT NULL
), ev AS (
  SELECT 'CT' AS tool, time, user_type, tenant, change_tracker_wid AS instance, wd_event_date FROM tracker_events
  UNION ALL
  SELECT 'TC', time, user_type, tenant, tenant_compare_scope_wid, wd_event_date FROM compare_events
  UNION ALL
  SELECT 'AS', time, user_type, tenant_name, scope_external_id, wd_event_date FROM scopes
  WHERE scope_external_id NOT IN (SELECT scope_external_id FROM br)
), cells AS (
  SELECT DISTINCT tool,
         CASE WHEN day(time) <= 15 THEN make_date(year(time), month(time), 15) ELSE last_day(CAST(time AS DATE)) END AS period,
         user_type, tenant, instance
  FROM ev
  WHERE wd_event_date >= '2024-06-01' AND wd_event_date < '2024-12-16'
    AND time >= TIMESTAMP '2024-06-01' AND time < TIMESTAMP '2024-12-16'
    AND user_type IN ('Customer', 'Implementer')
)
SELECT tool, period, user_type, tenant, instance,
       CASE WHEN tool = 'AS' THEN instance IN (SELECT s FROM pushed WHERE s IS NOT NULL)
            ELSE instance IN (SELECT input_id FROM br WHERE input_id IS NOT NULL
                              AND scope_external_id IN (SELECT s FROM pushed WHERE s IS NOT NULL)) END AS migrated
FROM cells

), m AS (
  SELECT DISTINCT lower(tenant_name) AS k, billing_id FROM tenants WHERE billing_id IS NOT NULL
), j AS (
  SELECT m.billing_id, ta.user_type, ta.period, ta.migrated FROM ta JOIN m ON lower(ta.tenant) = m.k
)
SELECT billing_id, user_type, min(period) AS first_period,
       min(period) FILTER (WHERE migrated) AS first_migrated_period,
       CASE WHEN min(period) FILTER (WHERE migrated) IS NOT NULL THEN 'Migrated' ELSE 'Created Only' END AS status,
       coalesce(min(period) FILTER (WHERE migrated), min(period)) AS report_period
FROM j GROUP BY billing_id, user_type

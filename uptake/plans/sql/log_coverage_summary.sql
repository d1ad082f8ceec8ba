-- Row count and first and last partition day of every log table.
WITH u AS (
  SELECT 'tracker_events' AS source, wd_event_date FROM tracker_events
  UNION ALL SELECT 'compare_events', wd_event_date FROM compare_events
  UNION ALL SELECT 'scopes', wd_event_date FROM scopes
  UNION ALL SELECT 'scope_inputs', wd_event_date FROM scope_inputs
  UNION ALL SELECT 'migrations', wd_event_date FROM migrations
  UNION ALL SELECT 'builds', wd_event_date FROM builds
  UNION ALL SELECT 'load_requests', wd_event_date FROM load_requests
  UNION ALL SELECT 'runs', wd_event_date FROM runs
)
SELECT source, count(*) AS rows,
       min(CAST(try_strptime(wd_event_date, '%Y-%m-%d') AS DATE)) AS first_day,
       max(CAST(try_strptime(wd_event_date, '%Y-%m-%d') AS DATE)) AS last_day
FROM u GROUP BY source

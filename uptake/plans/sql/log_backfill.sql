WITH months AS (
  SELECT CAST(m AS DATE) AS m FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS t(m)),
starts AS (
  SELECT m + CAST(k AS INTEGER) AS slice_start FROM months, range(0, 29, 7) AS r(k)
  WHERE month(m + CAST(k AS INTEGER)) = month(m)),
slices AS (
  SELECT slice_start, coalesce(lead(slice_start) OVER (ORDER BY slice_start), DATE '2025-01-01') AS slice_end FROM starts),
logs AS (
  SELECT 'tracker_events' AS source, wd_event_date AS d, time <= TIMESTAMP '2025-01-08' AS ok FROM tracker_events
  UNION ALL SELECT 'compare_events', wd_event_date, time <= TIMESTAMP '2025-01-08' FROM compare_events
  UNION ALL SELECT 'scopes', wd_event_date, time <= TIMESTAMP '2025-01-08' FROM scopes
  UNION ALL SELECT 'scope_inputs', wd_event_date, TRUE FROM scope_inputs
  UNION ALL SELECT 'migrations', wd_event_date, greatest(time, time_start, time_end) <= TIMESTAMP '2025-01-08'
    AND time IS NOT NULL AND time_start IS NOT NULL AND time_end IS NOT NULL FROM migrations
  UNION ALL SELECT 'builds', wd_event_date, time <= TIMESTAMP '2025-01-08' FROM builds
  UNION ALL SELECT 'load_requests', wd_event_date, time <= TIMESTAMP '2025-01-08' FROM load_requests
  UNION ALL SELECT 'runs', wd_event_date, time <= TIMESTAMP '2025-01-08' FROM runs)
SELECT n.source, s.slice_start, s.slice_end, count(l.d) FILTER (WHERE l.ok) AS kept_rows, count(l.d) FILTER (WHERE l.ok IS NOT TRUE) AS dropped_rows
FROM slices s CROSS JOIN (SELECT DISTINCT source FROM logs) n
LEFT JOIN logs l ON l.source = n.source AND TRY_CAST(l.d AS DATE) >= s.slice_start AND TRY_CAST(l.d AS DATE) < s.slice_end
GROUP BY ALL

-- Rows stored in a later day partition than their event time, per log and month.
WITH u AS (
  SELECT 'tracker_events' AS log, time, wd_event_date FROM tracker_events
  UNION ALL SELECT 'compare_events', time, wd_event_date FROM compare_events
  UNION ALL SELECT 'scopes', time, wd_event_date FROM scopes
  UNION ALL SELECT 'migrations', time, wd_event_date FROM migrations
), d AS (
  SELECT log, CAST(date_trunc('month', time) AS DATE) AS month,
         date_diff('day', CAST(time AS DATE), CAST(try_strptime(wd_event_date, '%Y-%m-%d') AS DATE)) AS delay
  FROM u WHERE time IS NOT NULL
)
SELECT log, month, count(*) AS total, count(*) FILTER (WHERE delay > 0) AS late,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY log, month

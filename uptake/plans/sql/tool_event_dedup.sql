-- Distinct change-tracker rows with their copy counts.
SELECT time, tenant, user_type, change_tracker_wid, wd_event_date, count(*) AS copies
FROM tracker_events
GROUP BY ALL

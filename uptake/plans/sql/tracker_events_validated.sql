-- Change-tracker rows with the first failing validation check (NULL when valid).
SELECT time, tenant, user_type, change_tracker_wid, wd_event_date,
       CASE WHEN time IS NULL THEN 'null_time'
            WHEN time > TIMESTAMP '2025-01-08 00:00:00' THEN 'future_time'
            WHEN NOT coalesce(regexp_full_match(wd_event_date, '\d{4}-\d{2}-\d{2}')
                              AND try_strptime(wd_event_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_partition'
            WHEN NOT coalesce(regexp_full_match(change_tracker_wid, '[0-9a-f]{32}'), false) THEN 'bad_wid'
            WHEN tenant IS NULL OR trim(tenant) = '' THEN 'no_tenant'
       END AS reason
FROM tracker_events

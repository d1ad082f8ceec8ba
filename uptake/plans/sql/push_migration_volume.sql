-- Scope pushes per half-month period and user type.
SELECT CASE WHEN day(time) <= 15 THEN make_date(year(time), month(time), 15) ELSE last_day(CAST(time AS DATE)) END AS period,
       user_type, count(DISTINCT event_id) AS events, count(DISTINCT migration_id) AS migrations,
       count(DISTINCT cc_billing_id) AS billing_ids
FROM migrations
WHERE event_type = 'push_migration' AND time IS NOT NULL
GROUP BY ALL

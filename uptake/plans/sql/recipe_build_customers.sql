-- Distinct customers building with recipes per tool and half-month in [2024-06-01, 2024-12-16).
WITH b AS (
  SELECT CASE WHEN build_type = 'Foundation Tenant Build' THEN 'FR' ELSE 'MR' END AS tool,
         CAST(wd_event_date AS DATE) AS d, customer_billing_id, build_status
  FROM builds
  WHERE build_type IN ('Foundation Tenant Build', 'Migration Recipe')
    AND CAST(wd_event_date AS DATE) >= DATE '2024-06-01' AND CAST(wd_event_date AS DATE) < DATE '2024-12-16'
)
SELECT tool, CASE WHEN day(d) <= 15 THEN make_date(year(d), month(d), 15) ELSE last_day(d) END AS period,
       count(DISTINCT customer_billing_id) AS customers,
       count(DISTINCT customer_billing_id) FILTER (WHERE build_status = 'Completed') AS completed_customers,
       count(*) AS builds
FROM b GROUP BY ALL

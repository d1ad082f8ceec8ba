-- New and running count of billing ids by the half-month of their first materialized-scope push.
WITH firsts AS (
  SELECT cc_billing_id, min(time) AS t
  FROM migrations
  WHERE event_type = 'push_migration' AND source_object_type = 'Materialized Scope'
    AND cc_billing_id IS NOT NULL AND time IS NOT NULL
  GROUP BY cc_billing_id
), per AS (
  SELECT CASE WHEN day(t) <= 15 THEN make_date(year(t), month(t), 15) ELSE last_day(CAST(t AS DATE)) END AS period,
         count(*) AS new_adopters
  FROM firsts GROUP BY 1
)
SELECT period, new_adopters, CAST(sum(new_adopters) OVER (ORDER BY period) AS BIGINT) AS cumulative_adopters
FROM per

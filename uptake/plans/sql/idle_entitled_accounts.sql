-- Live entitled accounts without a tool use in the 90 days before 2024-12-20.
WITH live AS (
  SELECT account_id, min(initial_go_live_date) AS go_live_date FROM entitlements
  WHERE account_id IS NOT NULL AND customer_tenant_prefix IS NOT NULL AND deployment_status = 'Deployed' AND initial_go_live_date <= DATE '2024-12-20'
  GROUP BY account_id
), uses AS (
  SELECT lower(trim(tenant)) AS k, wd_event_date FROM tracker_events UNION ALL SELECT lower(trim(tenant)), wd_event_date FROM compare_events
), latest AS (
  SELECT t.sf_account_id AS account_id, CAST(max(u.wd_event_date) AS DATE) AS last_use_date
  FROM uses u JOIN tenants t ON lower(trim(t.tenant_name)) = u.k WHERE u.wd_event_date <= '2024-12-20' GROUP BY 1
)
SELECT l.account_id, a.account_name, l.go_live_date, u.last_use_date, datediff('day', u.last_use_date, DATE '2024-12-20') AS idle_days
FROM live l LEFT JOIN latest u USING (account_id) LEFT JOIN accounts a ON a.sf_account_id = l.account_id
WHERE u.last_use_date IS NULL OR u.last_use_date < DATE '2024-12-20' - 90

-- Monthly cohorts of new tool-using accounts and how many are active in each later month before December 2024.
WITH uses AS (
  SELECT tenant, user_type, wd_event_date FROM tracker_events UNION ALL SELECT tenant, user_type, wd_event_date FROM compare_events
), active AS (
  SELECT DISTINCT t.sf_account_id AS account, CAST(date_trunc('month', CAST(u.wd_event_date AS DATE)) AS DATE) AS month
  FROM uses u JOIN tenants t ON lower(trim(t.tenant_name)) = lower(trim(u.tenant))
  WHERE u.user_type IN ('Customer', 'Implementer') AND u.wd_event_date < '2024-12-01' AND t.sf_account_id IS NOT NULL
), firsts AS (SELECT account, min(month) AS cohort FROM active GROUP BY account),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, CAST(unnest(range(datediff('month', cohort, DATE '2024-12-01'))) AS INTEGER) AS months_since FROM sizes),
seen AS (SELECT f.cohort, datediff('month', f.cohort, a.month) AS months_since, count(*) AS n FROM active a JOIN firsts f USING (account) GROUP BY ALL)
SELECT g.cohort, g.months_since, g.cohort_size, coalesce(s.n, 0) AS active_accounts, coalesce(s.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN seen s ON s.cohort = g.cohort AND s.months_since = g.months_since

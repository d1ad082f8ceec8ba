-- Billing ids known to accounts, tenants or both; the account spelling wins.
WITH p AS (
  SELECT upper(trim(billing_id)) AS k, max(trim(billing_id)) AS sp FROM accounts
  WHERE billing_id IS NOT NULL AND trim(billing_id) <> '' GROUP BY 1
), s AS (
  SELECT upper(trim(billing_id)) AS k, max(trim(billing_id)) AS ss FROM tenants
  WHERE billing_id IS NOT NULL AND trim(billing_id) <> '' GROUP BY 1
)
SELECT coalesce(p.sp, s.ss) AS billing_id,
       CASE WHEN p.k IS NOT NULL AND s.k IS NOT NULL THEN 'both'
            WHEN p.k IS NOT NULL THEN 'accounts_only' ELSE 'tenants_only' END AS source
FROM p FULL OUTER JOIN s ON p.k = s.k

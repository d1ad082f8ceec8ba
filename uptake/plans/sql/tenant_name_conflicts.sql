-- Tenant names held by more than one record.
SELECT lower(trim(tenant_name)) AS tenant_key, count(*) AS records, count(DISTINCT sf_account_id) AS accounts,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM tenants GROUP BY 1 HAVING count(*) >= 2

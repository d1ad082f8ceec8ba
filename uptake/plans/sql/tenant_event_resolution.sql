-- Change-tracker runs per lower-cased tenant name and billing id it resolves to.
WITH r AS (SELECT lower(tenant) AS tenant_key, count(*) AS runs FROM tracker_events WHERE tenant IS NOT NULL GROUP BY 1),
     n AS (SELECT DISTINCT lower(tenant_name) AS tenant_key, billing_id FROM tenants WHERE billing_id IS NOT NULL)
SELECT r.tenant_key, n.billing_id, r.runs FROM r JOIN n USING (tenant_key)

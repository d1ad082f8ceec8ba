-- Tenants with a tool-fed migrated scope in the 180 days before 2024-12-20 and an active deployment.
WITH k AS (
  SELECT DISTINCT lower(trim(s.tenant_name)) AS k
  FROM migrations m JOIN scopes s ON s.scope_external_id = m.source_object_id
  WHERE m.time >= TIMESTAMP '2024-06-23' AND s.tenant_name IS NOT NULL
    AND m.source_object_id IN (SELECT scope_external_id FROM scope_inputs WHERE input_type IS NOT NULL)
)
SELECT DISTINCT t.tenant_name, t.sf_account_id
FROM tenants t
WHERE t.tenant_type IN ('Production', 'Sandbox', 'Sandbox-Preview')
  AND lower(trim(t.tenant_name)) IN (SELECT k FROM k)
  AND t.sf_account_id IN (SELECT customer_sf_account_id FROM deployments
                          WHERE overall_status = 'Active' AND customer_sf_account_id IS NOT NULL)

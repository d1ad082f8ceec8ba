-- Distinct tenant lookup rows with a non-blank billing id.
SELECT DISTINCT sf_account_id, billing_id, tenant_name, tenant_type, tenant_prefix
FROM tenants WHERE trim(billing_id) <> ''

-- Missing, matched and dangling values of every referring column.
WITH uses AS (
  SELECT 'tenants.sf_account_id' AS reference, sf_account_id AS v, sf_account_id IN (SELECT sf_account_id FROM accounts WHERE sf_account_id IS NOT NULL) AS known FROM tenants
  UNION ALL
  SELECT 'deployments.customer_sf_account_id' AS reference, customer_sf_account_id AS v, customer_sf_account_id IN (SELECT sf_account_id FROM accounts WHERE sf_account_id IS NOT NULL) AS known FROM deployments
  UNION ALL
  SELECT 'tenants.billing_id' AS reference, billing_id AS v, billing_id IN (SELECT billing_id FROM accounts WHERE billing_id IS NOT NULL) AS known FROM tenants
  UNION ALL
  SELECT 'migrations.cc_billing_id' AS reference, cc_billing_id AS v, cc_billing_id IN (SELECT billing_id FROM accounts WHERE billing_id IS NOT NULL) AS known FROM migrations
  UNION ALL
  SELECT 'builds.customer_billing_id' AS reference, customer_billing_id AS v, customer_billing_id IN (SELECT billing_id FROM accounts WHERE billing_id IS NOT NULL) AS known FROM builds
  UNION ALL
  SELECT 'tracker_events.tenant' AS reference, lower(trim(tenant)) AS v, lower(trim(tenant)) IN (SELECT lower(trim(tenant_name)) FROM tenants WHERE tenant_name IS NOT NULL) AS known FROM tracker_events
  UNION ALL
  SELECT 'compare_events.tenant' AS reference, lower(trim(tenant)) AS v, lower(trim(tenant)) IN (SELECT lower(trim(tenant_name)) FROM tenants WHERE tenant_name IS NOT NULL) AS known FROM compare_events
  UNION ALL
  SELECT 'scopes.tenant_name' AS reference, lower(trim(tenant_name)) AS v, lower(trim(tenant_name)) IN (SELECT lower(trim(tenant_name)) FROM tenants WHERE tenant_name IS NOT NULL) AS known FROM scopes
  UNION ALL
  SELECT 'load_requests.customer' AS reference, lower(trim(customer)) AS v, lower(trim(customer)) IN (SELECT lower(trim(tenant_name)) FROM tenants WHERE tenant_name IS NOT NULL) AS known FROM load_requests
  UNION ALL
  SELECT 'scope_inputs.scope_external_id' AS reference, scope_external_id AS v, scope_external_id IN (SELECT scope_external_id FROM scopes WHERE scope_external_id IS NOT NULL) AS known FROM scope_inputs
  UNION ALL
  SELECT 'migrations.source_object_id' AS reference, source_object_id AS v, source_object_id IN (SELECT scope_external_id FROM scopes WHERE scope_external_id IS NOT NULL) AS known FROM migrations
  UNION ALL
  SELECT 'scope_inputs.input_id', input_id, input_id IN (SELECT change_tracker_wid FROM tracker_events UNION SELECT tenant_compare_scope_wid FROM compare_events) FROM scope_inputs
), judged AS (SELECT reference, v, coalesce(trim(v), '') = '' AS missing, known FROM uses)
SELECT reference, count(*) AS row_count, count(*) FILTER (missing) AS missing, count(*) FILTER (NOT missing AND known) AS matched,
       count(*) FILTER (NOT missing AND NOT known) AS dangling, count(DISTINCT v) FILTER (NOT missing AND NOT known) AS dangling_values
FROM judged GROUP BY reference

-- Accounts in the customer denominator on 2024-12-20.
SELECT a.sf_account_id, a.segment, a.enterprise_size_group
FROM accounts a
WHERE a.assumed_enterprise_go_live_date IS NOT NULL
  AND a.segment IS NOT NULL AND a.segment NOT IN ('Internal', 'Demo', 'Test')
  AND EXISTS (SELECT 1 FROM tenants t WHERE t.sf_account_id = a.sf_account_id
              AND t.tenant_type = 'Production' AND t.status = 'Active' AND t.tenant_prefix IS NOT NULL
              AND t.tenant_start_date <= TIMESTAMP '2024-12-20'
              AND (t.tenant_expire_date IS NULL OR t.tenant_expire_date >= TIMESTAMP '2024-12-20'))
  AND (NOT EXISTS (SELECT 1 FROM deployments d WHERE d.customer_sf_account_id = a.sf_account_id)
       OR EXISTS (SELECT 1 FROM deployments d WHERE d.customer_sf_account_id = a.sf_account_id
                  AND d.overall_status IN ('Active', 'Complete')
                  AND d.phase IS NOT NULL
                  AND d.phase NOT IN ('Cancelled', 'On Hold', 'Data Conversion Only', 'Internal Build', 'Advisory')
                  AND d.product_area IS NOT NULL AND d.product_area NOT IN ('Internal Tools', 'Training Only')))

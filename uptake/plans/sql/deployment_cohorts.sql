-- Deployments in the standard or shifted window as of 2024-12-20, with flags.
WITH c AS (
  SELECT *,
    coalesce((type <> 'Initial Deployment' OR phase = 'Launch Express')
             AND deployment_start_date BETWEEN DATE '2024-06-01' AND DATE '2024-12-16', false) AS std,
    coalesce((type = 'Initial Deployment' AND phase <> 'Launch Express')
             AND deployment_start_date BETWEEN DATE '2023-12-01' AND DATE '2024-06-16', false) AS shf
  FROM deployments WHERE overall_status IN ('Active', 'Complete')
)
SELECT sf_deployment_id, customer_sf_account_id, CASE WHEN std THEN 'standard' ELSE 'shifted' END AS "window",
       CASE WHEN std THEN overall_status = 'Active' ELSE true END AS qualifies_as_active,
       coalesce(phase IN ('Cancelled', 'On Hold', 'Data Conversion Only', 'Internal Build', 'Advisory', 'Pilot'), false)
       OR coalesce(product_area IN ('Internal Tools', 'Training Only'), false) AS is_excluded_scope
FROM c WHERE std OR shf

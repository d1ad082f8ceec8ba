-- Deployments active since 2024-06-01 or completed after it.
SELECT sf_deployment_id, customer_sf_account_id, type, phase, product_area
FROM deployments
WHERE (overall_status = 'Active' AND deployment_start_date >= DATE '2024-06-01')
   OR (overall_status IN ('Active', 'Complete') AND deployment_completion_date >= DATE '2024-06-01')

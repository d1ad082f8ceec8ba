-- Accounts bucketed Phase X, Initial or No Deployment.
SELECT a.sf_account_id,
       CASE WHEN count(d.sf_deployment_id) = 0 THEN 'No Deployment'
            WHEN bool_or(d.type IS NULL OR d.type <> 'Initial Deployment') THEN 'Phase X'
            ELSE 'Initial' END AS bucket,
       count(d.sf_deployment_id) AS deployments
FROM accounts a LEFT JOIN deployments d ON d.customer_sf_account_id = a.sf_account_id
GROUP BY a.sf_account_id

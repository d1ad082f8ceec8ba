-- Deployments matched to accounts on the first 15 characters of the account id.
SELECT d.sf_deployment_id, a.sf_account_id, a.account_name
FROM deployments d LEFT JOIN accounts a ON substr(d.customer_sf_account_id, 1, 15) = substr(a.sf_account_id, 1, 15)

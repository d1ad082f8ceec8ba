-- Latest start date per account and deployment attribute combination.
SELECT customer_sf_account_id, type, phase, product_area, priming_partner_name,
       max(deployment_start_date) AS latest_start, count(*) AS deployments
FROM deployments GROUP BY ALL

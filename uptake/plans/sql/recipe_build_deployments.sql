-- Recipe builds in [2024-06-01, 2024-12-16) with account attributes and deployments started or completed since June.
SELECT CASE WHEN b.build_type = 'Foundation Tenant Build' THEN 'Foundation' ELSE 'Migration' END AS recipe_type, b.customer_billing_id,
       CAST(b.wd_event_date AS DATE) AS wd_event_date,
       CASE WHEN day(CAST(b.wd_event_date AS DATE)) <= 15 THEN CAST(date_trunc('month', CAST(b.wd_event_date AS DATE)) AS DATE) + 14
            ELSE last_day(CAST(b.wd_event_date AS DATE)) END AS period,
       b.build_status, a.sf_account_id, upper(a.sf_account_id) IN (SELECT upper(account_id) FROM programme_registry) AS go_customer, a.account_name,
       coalesce(a.enterprise_size_group, 'Unknown') AS enterprise_size_group, coalesce(a.segment, 'Unknown') AS segment,
       coalesce(a.super_industry, 'Unknown') AS super_industry, coalesce(d.product_area, 'No Deployment') AS deployment_product_area,
       coalesce(d.priming_partner_name, 'No Deployment') AS deployment_partner, coalesce(d.phase, 'No Deployment') AS deployment_phase,
       coalesce(d.type, 'No Deployment') AS deployment_type, d.sf_deployment_id,
       CAST(date_trunc('month', d.deployment_start_date) AS DATE) AS deployment_month
FROM builds b JOIN accounts a ON a.billing_id = b.customer_billing_id
LEFT JOIN deployments d ON d.customer_sf_account_id = a.sf_account_id
  AND ((d.overall_status = 'Active' AND d.deployment_start_date >= DATE '2024-06-01')
       OR (d.overall_status IN ('Active', 'Complete') AND d.deployment_completion_date >= DATE '2024-06-01'))
WHERE b.build_type IN ('Foundation Tenant Build', 'Migration Recipe') AND b.wd_event_date >= '2024-06-01' AND b.wd_event_date < '2024-12-16'

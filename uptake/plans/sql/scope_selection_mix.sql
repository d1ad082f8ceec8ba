-- Distinct scopes per month, environment and selection type, split by user type.
SELECT CAST(date_trunc('month', CAST(wd_event_date AS DATE)) AS DATE) AS month, wd_env, scope_selection_type,
       count(DISTINCT scope_external_id) AS scopes,
       count(DISTINCT scope_external_id) FILTER (WHERE user_type = 'Customer') AS customer_scopes,
       count(DISTINCT scope_external_id) FILTER (WHERE user_type = 'Implementer') AS implementer_scopes,
       count(DISTINCT lower(trim(tenant_name))) AS tenants
FROM scopes GROUP BY ALL

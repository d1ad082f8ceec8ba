-- Distinct account attribute rows with Unknown for a missing attribute; NULL or blank account ids left out.
SELECT DISTINCT sf_account_id,
       coalesce(enterprise_size_group, 'Unknown') AS enterprise_size_group,
       coalesce(segment, 'Unknown') AS segment,
       coalesce(super_industry, 'Unknown') AS super_industry,
       coalesce(industry, 'Unknown') AS industry
FROM accounts
WHERE trim(sf_account_id) <> ''

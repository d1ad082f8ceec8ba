-- Account counts per overlapping market segment, zero rows kept.
WITH f AS (
  SELECT a.sf_account_id, a.enterprise_size_group,
         coalesce(bool_or(d.phase = 'Launch Express'), false) AS launch,
         coalesce(bool_or(upper(d.priming_partner_name) LIKE '%GO%'), false) AS go,
         coalesce(bool_or(d.overall_status = 'Active'), false) AS active
  FROM accounts a LEFT JOIN deployments d ON d.customer_sf_account_id = a.sf_account_id
  GROUP BY a.sf_account_id, a.enterprise_size_group
), m AS (
  SELECT 'All' AS market_segment, sf_account_id, active FROM f
  UNION ALL SELECT 'LE', sf_account_id, active FROM f WHERE enterprise_size_group = 'LE'
  UNION ALL SELECT 'ME', sf_account_id, active FROM f WHERE enterprise_size_group = 'ME'
  UNION ALL SELECT 'Launch/Express', sf_account_id, active FROM f WHERE launch
  UNION ALL SELECT 'GO Partners', sf_account_id, active FROM f WHERE go
), s(market_segment) AS (VALUES ('All'), ('LE'), ('ME'), ('Launch/Express'), ('GO Partners'))
SELECT s.market_segment, count(DISTINCT m.sf_account_id) AS accounts,
       count(DISTINCT m.sf_account_id) FILTER (WHERE m.active) AS with_active_deployment
FROM s LEFT JOIN m USING (market_segment) GROUP BY s.market_segment

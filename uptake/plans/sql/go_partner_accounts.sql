-- Accounts served by a partner whose name contains GO (any case).
SELECT DISTINCT d.customer_sf_account_id AS sf_account_id, trim(d.priming_partner_name) AS partner
FROM deployments d
WHERE upper(d.priming_partner_name) LIKE '%GO%'
  AND d.customer_sf_account_id IN (SELECT sf_account_id FROM accounts)

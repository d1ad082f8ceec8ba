-- Billing ids that build tenants but are unknown to the account table.
SELECT upper(trim(customer_billing_id)) AS billing_id, min(time) AS first_build, count(*) AS builds
FROM builds
WHERE customer_billing_id IS NOT NULL AND trim(customer_billing_id) <> ''
  AND upper(trim(customer_billing_id)) NOT IN (
    SELECT upper(trim(billing_id)) FROM accounts WHERE billing_id IS NOT NULL AND trim(billing_id) <> '')
GROUP BY 1

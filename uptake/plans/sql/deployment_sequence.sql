-- Qualifying deployments numbered per account; any-qualifying flag on every row.
WITH d AS (
  SELECT *, coalesce(overall_status IN ('Active', 'Complete'), false) AS q
  FROM deployments WHERE customer_sf_account_id IS NOT NULL
)
SELECT sf_deployment_id, customer_sf_account_id,
       CAST(CASE WHEN q THEN sum(CAST(q AS INTEGER)) OVER (PARTITION BY customer_sf_account_id
            ORDER BY deployment_start_date NULLS LAST, sf_deployment_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS INTEGER) AS seq,
       bool_or(q) OVER (PARTITION BY customer_sf_account_id) AS account_has_qualifying
FROM d

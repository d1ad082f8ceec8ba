-- Deployments per status and type at every month end of 2023 and 2024.
WITH ends AS (SELECT last_day(CAST(unnest(generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end),
held AS (
  SELECT e.month_end, v.* FROM deployment_versions v JOIN ends e
    ON v.effective_start_date <= e.month_end AND (v.effective_end_date IS NULL OR v.effective_end_date > e.month_end)
  QUALIFY row_number() OVER (PARTITION BY v.deployment_id, e.month_end ORDER BY v.effective_start_date DESC, v.version_id DESC) = 1
)
SELECT h.month_end, h.overall_status, h.deployment_type, count(*) AS deployments, count(DISTINCT h.customer_id) AS accounts,
       count(*) FILTER (p.deployment_id IS NULL OR p.overall_status IS DISTINCT FROM h.overall_status) AS entered
FROM held h LEFT JOIN held p ON p.deployment_id = h.deployment_id AND p.month_end = last_day(h.month_end - INTERVAL 1 MONTH)
WHERE h.month_end >= DATE '2023-01-31' GROUP BY ALL

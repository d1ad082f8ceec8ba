-- Monthly distinct tenants per tool with change, least-squares trend and trailing variance.
WITH ev AS (
  SELECT 'CT' AS tool, CAST(date_trunc('month', time) AS DATE) AS month, lower(trim(tenant)) AS k
  FROM tracker_events WHERE time IS NOT NULL
  UNION ALL
  SELECT 'TC', CAST(date_trunc('month', time) AS DATE), lower(trim(tenant)) FROM compare_events WHERE time IS NOT NULL
), cnt AS (
  SELECT tool, month, count(DISTINCT k) AS value FROM ev GROUP BY tool, month
), grid AS (
  SELECT t.tool, m.month FROM (SELECT DISTINCT month FROM ev) m, (VALUES ('CT'), ('TC')) t(tool)
), s AS (
  SELECT g.tool, g.month, CAST(coalesce(c.value, 0) AS BIGINT) AS value,
         CAST(row_number() OVER (PARTITION BY g.tool ORDER BY g.month) AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY g.tool) AS n
  FROM grid g LEFT JOIN cnt c USING (tool, month)
), t AS (
  SELECT *, lag(CAST(value AS DOUBLE)) OVER (PARTITION BY tool ORDER BY month) AS prev,
         regr_slope(value, idx) OVER (PARTITION BY tool) AS slope,
         regr_intercept(value, idx) OVER (PARTITION BY tool) AS intercept
  FROM s
), f AS (
  SELECT *, intercept + slope * idx AS fitted FROM t
)
SELECT tool, month, value, idx, idx = n AS is_last,
       CASE WHEN prev <> 0 THEN (value - prev) / abs(prev) END AS change,
       slope, intercept, fitted,
       CASE WHEN abs(avg(fitted) OVER (PARTITION BY tool)) <> 0 THEN
            avg(value - fitted) OVER (PARTITION BY tool ORDER BY month ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
            / abs(avg(fitted) OVER (PARTITION BY tool)) END AS variance
FROM f

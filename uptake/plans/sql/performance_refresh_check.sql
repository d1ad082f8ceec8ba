-- Per month, the performance table refreshed on 2024-12-20 from its state of 2024-09-10 against a full recomputation.
WITH rr AS (
  SELECT implementation_type_name AS t, CAST(date_trunc('month', CAST(wd_event_date AS DATE)) AS DATE) AS month, client_id AS tools,
         wd_env_type AS env, CAST(wd_event_date AS DATE) AS day, transformation_time AS tt, ws_time AS ws, total_time AS tot, instance_count AS ic
  FROM runs WHERE implementation_type_name IS NOT NULL
), latest AS (
  SELECT max(month) AS m FROM rr WHERE day BETWEEN DATE '2022-09-01' AND DATE '2024-09-10'
), reread AS (
  SELECT CASE WHEN m > DATE '2022-12-01' THEN CAST(m - INTERVAL 1 MONTH AS DATE) ELSE DATE '2022-12-01' END AS r FROM latest
), part AS (
  SELECT 'stored' AS part, DATE '2022-09-01' AS lo, DATE '2024-09-10' AS hi
  UNION ALL SELECT 'fresh', r, DATE '2024-12-20' FROM reread
  UNION ALL SELECT 'full', DATE '2022-12-01', DATE '2024-12-20'
), x AS (SELECT * FROM rr JOIN part ON day BETWEEN lo AND hi
), st AS (
  SELECT part, t, month, tools, env, count(*) AS n, [avg(tt), max(tt), avg(ws), max(ws), avg(tot), max(tot), sum(ic), max(ic)] AS v,
         CASE WHEN sum(ic) <> 0 THEN avg(tt) * count(*) / sum(ic) END AS u1, CASE WHEN sum(ic) <> 0 THEN avg(ws) * count(*) / sum(ic) END AS u2,
         CASE WHEN sum(ic) <> 0 THEN avg(tot) * count(*) / sum(ic) END AS u3
  FROM x GROUP BY ALL
), pc AS (
  SELECT part, t, month, list_concat(list_concat(quantile_cont(tt, [0.9, 0.95]), quantile_cont(ws, [0.9, 0.95])),
         list_concat(quantile_cont(tot, [0.9, 0.95]), quantile_cont(ic, [0.9, 0.95]))) AS p
  FROM x GROUP BY ALL
), calc AS (
  SELECT part, t, month, tools, env, list_concat([CAST(n AS DOUBLE)], list_concat(v, p)) AS monthly,
         [avg(u1) OVER w, stddev_samp(u1) OVER w, avg(u2) OVER w, stddev_samp(u2) OVER w, avg(u3) OVER w, stddev_samp(u3) OVER w] AS typed
  FROM st JOIN pc USING (part, t, month) WINDOW w AS (PARTITION BY part, t)
), refreshed AS (
  SELECT * FROM calc, reread WHERE part = 'fresh' OR (part = 'stored' AND month >= DATE '2022-12-01' AND month < r)
), pairs AS (
  SELECT coalesce(a.month, b.month) AS month, a.t IS NOT NULL AS in_a, b.t IS NOT NULL AS in_b, a.monthly AS ma, b.monthly AS mb, a.typed AS ta, b.typed AS tb
  FROM refreshed a FULL JOIN (SELECT * FROM calc WHERE part = 'full') b
    ON a.t = b.t AND a.month = b.month AND a.tools IS NOT DISTINCT FROM b.tools AND a.env IS NOT DISTINCT FROM b.env
), judged AS (
  SELECT month, in_a, in_b,
         len(list_filter(list_zip(ma, mb), lambda z: (z[1] IS NULL) <> (z[2] IS NULL) OR (abs(z[1] - z[2]) > 1e-6 AND abs(z[1] - z[2]) > 1e-6 * greatest(abs(z[1]), abs(z[2]))))) > 0 AS md,
         len(list_filter(list_zip(ta, tb), lambda z: (z[1] IS NULL) <> (z[2] IS NULL) OR (abs(z[1] - z[2]) > 1e-6 AND abs(z[1] - z[2]) > 1e-6 * greatest(abs(z[1]), abs(z[2]))))) > 0 AS td
  FROM pairs
)
SELECT month, count(*) FILTER (in_a) AS refreshed_rows, count(*) FILTER (in_b) AS full_rows, count(*) FILTER (NOT (in_a AND in_b)) AS unpaired_rows,
       count(*) FILTER (in_a AND in_b AND md) AS monthly_diffs, count(*) FILTER (in_a AND in_b AND td) AS type_diffs,
       count(*) FILTER (NOT (in_a AND in_b) OR md) > 0 AS differs
FROM judged GROUP BY month

-- Monthly run-time statistics per type, tool and environment; percentiles per type and month.
WITH rr AS (
  SELECT implementation_type_name, CAST(date_trunc('month', CAST(wd_event_date AS DATE)) AS DATE) AS month,
         client_id AS tools, wd_env_type AS environment, transformation_time, ws_time, total_time, instance_count
  FROM runs WHERE wd_event_date >= '2023-01-01' AND CAST(wd_event_date AS DATE) >= DATE '2023-01-01'
), st AS (
  SELECT implementation_type_name, month, tools, environment, count(*) AS count,
         avg(transformation_time) AS avg_transformation_time, max(transformation_time) AS max_trans_time,
         avg(ws_time) AS avg_ws_time, max(ws_time) AS max_ws_time,
         avg(total_time) AS avg_total_time, max(total_time) AS max_total_time,
         CAST(sum(instance_count) AS BIGINT) AS sum_instance_count, max(instance_count) AS max_instance_count
  FROM rr GROUP BY ALL
), pc AS (
  SELECT implementation_type_name, month,
         quantile_cont(transformation_time, 0.9) AS p90_trans_time, quantile_cont(transformation_time, 0.95) AS p95_trans_time,
         quantile_cont(ws_time, 0.9) AS p90_ws_time, quantile_cont(ws_time, 0.95) AS p95_ws_time,
         quantile_cont(total_time, 0.9) AS p90_total_time, quantile_cont(total_time, 0.95) AS p95_total_time,
         quantile_cont(instance_count, 0.9) AS p90_instance_count, quantile_cont(instance_count, 0.95) AS p95_instance_count
  FROM rr GROUP BY ALL
), mo AS (
  SELECT implementation_type_name, month, tools, environment, count,
         avg_transformation_time, max_trans_time, p90_trans_time, p95_trans_time,
         avg_ws_time, max_ws_time, p90_ws_time, p95_ws_time,
         avg_total_time, max_total_time, p90_total_time, p95_total_time,
         sum_instance_count, max_instance_count, p90_instance_count, p95_instance_count
  FROM st JOIN pc USING (implementation_type_name, month)
)
SELECT * FROM mo

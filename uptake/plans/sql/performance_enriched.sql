-- Monthly performance rows with catalog module and composite flag.
WITH r AS (SELECT payload_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS rec FROM type_payloads),
tl AS (
  SELECT payload_id, pos, CASE WHEN contains(rec.implementationType.descriptor, '+TG-TG') THEN coalesce(nullif(regexp_replace(replace(rec.implementationType.descriptor, '+TG-TG', ''), '\s+$', ''), ''), rec.implementationType.descriptor) WHEN contains(rec.implementationType.descriptor, '-TG+TG') THEN coalesce(nullif(regexp_replace(replace(rec.implementationType.descriptor, '-TG+TG', ''), '\s+$', ''), ''), rec.implementationType.descriptor) WHEN contains(rec.implementationType.descriptor, '+TG') THEN coalesce(nullif(regexp_replace(replace(rec.implementationType.descriptor, '+TG', ''), '\s+$', ''), ''), rec.implementationType.descriptor) WHEN contains(rec.implementationType.descriptor, '-TG') THEN coalesce(nullif(regexp_replace(replace(rec.implementationType.descriptor, '-TG', ''), '\s+$', ''), ''), rec.implementationType.descriptor) ELSE rec.implementationType.descriptor END AS implementation_type,
         coalesce(replace(rec.moduleName, ' *', ''), '') AS module,
         coalesce(rec.OX20Enabled, false) AS ox_enabled,
         coalesce(rec.migrateableBehavior.descriptor, '') AS migrateable
  FROM r WHERE rec.implementationTypeIsEndOfLifeForVersion = false AND rec.composite = false
), tc AS (
  SELECT implementation_type, module, ox_enabled, migrateable FROM (
    SELECT *, row_number() OVER (PARTITION BY implementation_type ORDER BY payload_id, pos) AS rn FROM tl) WHERE rn = 1
), cm AS (
  SELECT unnest(coalesce(rec.relatedNon_PrimaryTypes, []) || coalesce(rec.specificTypes, [])) AS m
  FROM r WHERE rec.implementationTypeIsEndOfLifeForVersion = false AND rec.composite = true
), cc AS (
  SELECT CASE WHEN contains(m.descriptor, '+TG-TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '+TG-TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '-TG+TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '-TG+TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '+TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '+TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '-TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '-TG', ''), '\s+$', ''), ''), m.descriptor) ELSE m.descriptor END AS composite_type FROM cm
), rr AS (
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
SELECT mo.*, tc.module,
       coalesce(mo.implementation_type_name IN (SELECT composite_type FROM cc WHERE composite_type IS NOT NULL), false) AS composite_type
FROM mo LEFT JOIN tc ON tc.implementation_type = mo.implementation_type_name

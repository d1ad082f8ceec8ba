-- Migrateable load requests per month and originator in [2023-12-01, 2024-12-01), with monthly share.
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
),
cp AS (WITH r AS (SELECT payload_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS rec FROM type_payloads), p AS (
  SELECT unnest(coalesce(rec.implementationComponentsForImplementationType, [])) AS c,
         coalesce(rec.migrateableBehavior.descriptor, '') AS behaviour
  FROM r WHERE rec.implementationTypeIsEndOfLifeForVersion = false AND rec.composite = false
), n AS (SELECT CASE WHEN contains(c.descriptor, '+TG-TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '+TG-TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '-TG+TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '-TG+TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '+TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '+TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '-TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '-TG', ''), '\s+$', ''), ''), c.descriptor) ELSE c.descriptor END AS component_name, behaviour FROM p)
SELECT component_name,
       CASE WHEN bool_or(behaviour = 'Migrateable') THEN 'Migrateable' ELSE min(behaviour) END AS migrateable
FROM n GROUP BY component_name
),
lr AS (
  SELECT l.*, tc.migrateable AS tm, cp.migrateable AS cm
  FROM load_requests l
  LEFT JOIN tc ON lower(trim(l.implementation_type)) = lower(trim(tc.implementation_type))
  LEFT JOIN cp ON lower(trim(l.implementation_component)) = lower(trim(cp.component_name))
  WHERE l.wd_event_date >= '2023-12-01' AND l.wd_event_date < '2024-12-01'
), m AS (
  SELECT CAST(date_trunc('month', time) AS DATE) AS month, originator FROM lr
  WHERE CASE WHEN nullif(lower(trim(tm)), '') IS NOT NULL THEN lower(trim(tm)) = 'migrateable'
             ELSE coalesce(lower(trim(cm)) = 'migrateable', false) END
), g AS (SELECT month, originator, count(*) AS requests FROM m GROUP BY ALL)
SELECT month, originator, requests, round(100.0 * requests / sum(requests) OVER (PARTITION BY month), 2) AS share_pct
FROM g

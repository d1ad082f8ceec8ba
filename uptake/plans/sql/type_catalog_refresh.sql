-- One row per cleaned type name of live, non-composite catalog records; the earliest record wins.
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
)
SELECT implementation_type, module, ox_enabled, migrateable FROM tc

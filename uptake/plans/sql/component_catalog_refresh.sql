-- One row per cleaned component with its resolved migrateable behaviour.
WITH r AS (SELECT payload_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS rec FROM type_payloads), p AS (
  SELECT unnest(coalesce(rec.implementationComponentsForImplementationType, [])) AS c,
         coalesce(rec.migrateableBehavior.descriptor, '') AS behaviour
  FROM r WHERE rec.implementationTypeIsEndOfLifeForVersion = false AND rec.composite = false
), n AS (SELECT CASE WHEN contains(c.descriptor, '+TG-TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '+TG-TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '-TG+TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '-TG+TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '+TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '+TG', ''), '\s+$', ''), ''), c.descriptor) WHEN contains(c.descriptor, '-TG') THEN coalesce(nullif(regexp_replace(replace(c.descriptor, '-TG', ''), '\s+$', ''), ''), c.descriptor) ELSE c.descriptor END AS component_name, behaviour FROM p)
SELECT component_name,
       CASE WHEN bool_or(behaviour = 'Migrateable') THEN 'Migrateable' ELSE min(behaviour) END AS migrateable
FROM n GROUP BY component_name

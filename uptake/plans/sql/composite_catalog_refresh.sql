-- Cleaned member names of live composite types, one row per array element.
WITH r AS (SELECT payload_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS rec FROM type_payloads), cm AS (
  SELECT unnest(coalesce(rec.relatedNon_PrimaryTypes, []) || coalesce(rec.specificTypes, [])) AS m
  FROM r WHERE rec.implementationTypeIsEndOfLifeForVersion = false AND rec.composite = true
), cc AS (
  SELECT CASE WHEN contains(m.descriptor, '+TG-TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '+TG-TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '-TG+TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '-TG+TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '+TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '+TG', ''), '\s+$', ''), ''), m.descriptor) WHEN contains(m.descriptor, '-TG') THEN coalesce(nullif(regexp_replace(replace(m.descriptor, '-TG', ''), '\s+$', ''), ''), m.descriptor) ELSE m.descriptor END AS composite_type FROM cm
)
SELECT composite_type FROM cc

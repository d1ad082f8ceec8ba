-- Catalog payload records flattened, uncleaned, with component and member counts.
WITH r AS (SELECT payload_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS rec FROM type_payloads)
SELECT payload_id, CAST(pos AS INTEGER) AS pos, rec.implementationType.descriptor AS descriptor,
       rec.moduleName AS module, rec.OX20Enabled AS ox_enabled, rec.migrateableBehavior.descriptor AS migrateable,
       rec.composite AS composite, rec.implementationTypeIsEndOfLifeForVersion AS end_of_life,
       CAST(coalesce(len(rec.implementationComponentsForImplementationType), 0) AS INTEGER) AS components,
       CAST(coalesce(len(rec.specificTypes), 0) + coalesce(len(rec.relatedNon_PrimaryTypes), 0) AS INTEGER) AS members
FROM r

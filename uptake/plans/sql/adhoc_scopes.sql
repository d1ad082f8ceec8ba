-- Scopes that no tool input feeds, with first time and the tenant of that first row.
WITH s AS (
  SELECT scope_external_id, time, tenant_name FROM scopes
  WHERE scope_external_id NOT IN (SELECT scope_external_id FROM scope_inputs WHERE input_id IS NOT NULL)
), f AS (SELECT scope_external_id, min(time) AS first_time FROM s GROUP BY 1)
SELECT f.scope_external_id, f.first_time,
       (SELECT min(s.tenant_name) FROM s WHERE s.scope_external_id = f.scope_external_id AND s.time = f.first_time) AS tenant_name
FROM f

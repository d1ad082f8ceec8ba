-- Scopes per month of creation and tool: checked, pushed, rolled back, and the median days to the first push.
WITH s AS (SELECT scope_external_id AS id, CAST(min(wd_event_date) AS DATE) AS created FROM scopes GROUP BY 1),
judged AS (
  SELECT s.*, CASE
      WHEN EXISTS (SELECT 1 FROM scope_inputs i WHERE i.scope_external_id = s.id AND i.input_id IS NOT NULL AND i.input_type ILIKE '%change tracker%') THEN 'Change Tracker'
      WHEN EXISTS (SELECT 1 FROM scope_inputs i WHERE i.scope_external_id = s.id AND i.input_id IS NOT NULL AND i.input_type ILIKE '%tenant compare%') THEN 'Tenant Compare'
      ELSE 'Adhoc Scope' END AS tool,
    EXISTS (SELECT 1 FROM migrations m WHERE m.source_object_id = s.id AND m.event_type IN ('validate_migration', 'preview_migration')) AS checked,
    EXISTS (SELECT 1 FROM migrations m WHERE m.source_object_id = s.id AND m.event_type = 'rollback_migration') AS rolled_back,
    (SELECT CAST(min(m.wd_event_date) AS DATE) FROM migrations m WHERE m.source_object_id = s.id AND m.event_type = 'push_migration') AS push
  FROM s
)
SELECT CAST(date_trunc('month', created) AS DATE) AS month, tool, count(*) AS scopes, count(*) FILTER (checked) AS checked, count(push) AS pushed,
       count(*) FILTER (rolled_back) AS rolled_back, count(push) / count(*) AS push_rate, median(push - created) AS median_push_days
FROM judged GROUP BY ALL

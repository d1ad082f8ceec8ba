-- Distinct scopes, inputs and bridge rows per month and input type.
SELECT CAST(date_trunc('month', CAST(wd_event_date AS DATE)) AS DATE) AS month, input_type,
       count(DISTINCT scope_external_id) AS scopes, count(DISTINCT input_id) AS inputs, count(*) AS rows
FROM scope_inputs GROUP BY ALL

-- One status per billing id and recipe build type.
SELECT customer_billing_id, build_type,
       CASE WHEN bool_or(build_status = 'Completed') THEN 'Completed'
            WHEN count(build_status) > 0 THEN 'Not Completed' END AS status,
       max(time) AS last_build
FROM builds
WHERE customer_billing_id IS NOT NULL AND build_type IN ('Foundation Tenant Build', 'Migration Recipe')
GROUP BY ALL

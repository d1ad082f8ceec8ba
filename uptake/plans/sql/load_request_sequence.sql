-- Every load request numbered in one global order.
SELECT row_number() OVER (ORDER BY time NULLS LAST, customer NULLS LAST, correlation_id NULLS LAST,
                                   originator NULLS LAST, implementation_type NULLS LAST,
                                   implementation_component NULLS LAST, wd_event_date NULLS LAST) AS seq,
       time, customer, correlation_id, originator, implementation_type, implementation_component, wd_event_date
FROM load_requests

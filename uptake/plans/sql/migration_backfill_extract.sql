-- Migration rows of [2023-01-01, 2025-01-01) with all three times present and not after 2025-01-08.
SELECT *, CAST(date_trunc('month', CAST(wd_event_date AS DATE)) AS DATE) AS slice
FROM migrations
WHERE wd_event_date >= '2023-01-01' AND wd_event_date < '2025-01-01'
  AND time <= TIMESTAMP '2025-01-08' AND time_start <= TIMESTAMP '2025-01-08'
  AND time_end <= TIMESTAMP '2025-01-08'

WITH created AS (
    SELECT alert_id, min(request_ts) AS created_at
    FROM alert_requests
    WHERE request_type = 'CREATE' AND alert_id IS NOT NULL
    GROUP BY alert_id
)
SELECT c.alert_id, created_at, request_ts AS resolved_at, resolution,
    CASE WHEN request_ts IS NULL THEN 'open'
        WHEN request_ts <= created_at + INTERVAL 24 HOUR THEN 'in_time'
        ELSE 'late' END AS turnaround
FROM created AS c
LEFT JOIN alert_requests AS v ON c.alert_id = v.alert_id AND request_type = 'RESOLVE'
    AND resolution IS NOT NULL AND request_ts >= created_at
QUALIFY row_number() OVER (PARTITION BY c.alert_id ORDER BY request_ts, request_id) = 1

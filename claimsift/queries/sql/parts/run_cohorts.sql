-- The two cohorts of the run at 08:00 on the report day, and on every day with claims.
SELECT run_date, processing_timestamp >= run_time - INTERVAL 168 HOUR AS is_recent, claims.*
FROM (
    SELECT run_date, (run_date + INTERVAL 8 HOUR) AT TIME ZONE 'UTC' AS run_time
    FROM (
        SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE AS run_date FROM warehouse_claims
        UNION SELECT DATE '2025-07-01'
    )
)
JOIN {{parts/featured_claims}} AS claims
    ON processing_timestamp BETWEEN run_time - INTERVAL 1440 HOUR AND run_time
WHERE is_recent OR processing_timestamp <= run_time - INTERVAL 720 HOUR

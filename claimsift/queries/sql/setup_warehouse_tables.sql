SELECT table_name, (ts AT TIME ZONE 'UTC')::DATE AS partition_date,
    count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'claims' AS table_name, processing_timestamp AS ts FROM warehouse_claims
    UNION ALL SELECT 'errors', error_timestamp FROM processing_errors
)
GROUP BY ALL

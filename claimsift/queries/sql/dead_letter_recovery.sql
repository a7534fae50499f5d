WITH failures AS (
    SELECT claim_id, count(*) AS error_count, min(error_timestamp) AS first_error_ts,
        max(error_timestamp) AS last_error_ts
    FROM processing_errors
    WHERE claim_id <> 'UNKNOWN'
    GROUP BY claim_id
)
SELECT f.*, count(processing_timestamp) > 0 AS recovered, min(processing_timestamp) AS recovered_ts,
    min(epoch_us(processing_timestamp) - epoch_us(first_error_ts)) // 1000000 AS seconds_to_recover
FROM failures AS f
LEFT JOIN warehouse_claims AS w ON f.claim_id = w.claim_id AND processing_timestamp > first_error_ts
GROUP BY ALL

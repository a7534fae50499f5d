WITH aged AS (
    SELECT *,
        epoch_us(TIMESTAMPTZ '2025-07-01 08:00:00+00') - epoch_us(processing_timestamp) AS micros
    FROM warehouse_claims
)
SELECT window_minutes, claim_id, claim_amount, patient_age, claim_status, processing_timestamp,
    micros // 60000000 AS minutes_ago, micros // 1000000 AS seconds_ago,
    count(*) OVER (PARTITION BY window_minutes) AS window_rows,
    row_number() OVER (
        PARTITION BY window_minutes
        ORDER BY micros, claim_id, claim_amount, patient_age, claim_status
    ) AS row_rank
FROM (VALUES (60), (5)) AS windows (window_minutes)
JOIN aged ON micros BETWEEN 0 AND window_minutes::BIGINT * 60000000
QUALIFY row_rank <= 10

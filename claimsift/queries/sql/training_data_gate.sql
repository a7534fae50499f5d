SELECT DATE '2025-07-01' AS run_date,
    count(*) AS total_claims,
    count(*) FILTER (synthetic_label_is_fraud = 1) AS fraud_claims,
    total_claims >= 1000 AND fraud_claims >= 50 AS passed,
    CASE WHEN total_claims < 1000
            THEN 'Not enough data to retrain. Need 1000+, have ' || total_claims
        WHEN fraud_claims < 50 THEN 'Not enough fraud examples. Need 50+, have ' || fraud_claims
    END AS message
FROM warehouse_claims
WHERE processing_timestamp BETWEEN '2025-06-01 08:00:00+00' AND '2025-07-01 08:00:00+00'

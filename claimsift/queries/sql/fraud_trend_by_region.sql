WITH placed AS (
    SELECT date_trunc('month', processing_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
        coalesce(nullif(nullif(provider_region, ''), 'None'), 'UNKNOWN') AS provider_region,
        coalesce(nullif(nullif(place_of_service, ''), 'None'), 'UNKNOWN') AS place_of_service,
        high_risk_flag, synthetic_label_is_fraud AS verdict, claim_amount
    FROM warehouse_claims
    WHERE processing_timestamp IS NOT NULL
)
SELECT month_start, provider_region, place_of_service, count(*) AS claim_count,
    count(*) FILTER (high_risk_flag) AS flagged_count,
    count(*) FILTER (verdict IN (0, 1)) AS labelled_count,
    count(*) FILTER (verdict = 1) AS fraud_count,
    coalesce(sum(claim_amount) FILTER (verdict = 1), 0) AS fraud_amount,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate
FROM placed
GROUP BY month_start, provider_region, ROLLUP (place_of_service)

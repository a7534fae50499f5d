WITH claims AS (
    SELECT claim_id, provider_id, patient_id, processing_timestamp, claim_amount,
           synthetic_label_is_fraud AS label, epoch_us(processing_timestamp) AS micros
    FROM warehouse_claims
    WHERE processing_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY processing_timestamp, claim_amount, provider_id, patient_id, label NULLS LAST) = 1
)
SELECT claim_id, provider_id, patient_id, processing_timestamp,
       count(*) OVER ever AS provider_claims,
       avg(label) FILTER (label IN (0, 1)) OVER ever AS provider_fraud_rate,
       count(*) OVER last_week AS provider_claims_7d,
       count(*) OVER last_month AS patient_claims_30d,
       coalesce(sum(claim_amount) OVER last_month, 0) AS patient_amount_30d
FROM claims
WINDOW ever AS (PARTITION BY provider_id ORDER BY micros
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_week AS (PARTITION BY provider_id ORDER BY micros
                     RANGE BETWEEN 168 * 3600000000 PRECEDING AND 1 PRECEDING),
       last_month AS (PARTITION BY patient_id ORDER BY micros
                      RANGE BETWEEN 720 * 3600000000 PRECEDING AND 1 PRECEDING)

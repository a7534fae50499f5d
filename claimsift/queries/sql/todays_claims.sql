SELECT claim_id, patient_id, provider_id, claim_amount, fraud_risk_score, high_risk_flag,
    processing_timestamp,
    row_number() OVER (
        ORDER BY processing_timestamp DESC, claim_id, patient_id, provider_id, claim_amount,
            fraud_risk_score, high_risk_flag
    ) AS row_rank
FROM warehouse_claims
WHERE processing_timestamp BETWEEN '2025-07-01 00:00:00+00' AND '2025-07-01 08:00:00+00'
QUALIFY row_rank <= 100

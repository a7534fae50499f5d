SELECT patient_id,
    row_number() OVER (PARTITION BY patient_id ORDER BY service_date DESC, claim_id) AS row_rank,
    claim_id, claim_amount, service_date, fraud_risk_score, high_risk_flag
FROM store_claims
QUALIFY row_rank <= 100

SELECT provider_id,
    row_number() OVER (PARTITION BY provider_id ORDER BY submission_date DESC, claim_id)
        AS row_rank,
    claim_id, patient_id, submission_date, claim_amount, fraud_risk_score, high_risk_flag
FROM store_claims

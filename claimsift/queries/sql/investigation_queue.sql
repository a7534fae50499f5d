SELECT row_number() OVER (ORDER BY fraud_risk_score DESC, claim_id) AS row_rank,
    claim_id, patient_id, provider_id, claim_amount, fraud_risk_score, submission_date
FROM store_claims
WHERE high_risk_flag
QUALIFY row_rank <= 100

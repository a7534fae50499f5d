SELECT claim_id, patient_id, provider_id, claim_amount, fraud_risk_score, high_risk_flag,
    claim_status
FROM store_claims SEMI JOIN alert_requests USING (claim_id)

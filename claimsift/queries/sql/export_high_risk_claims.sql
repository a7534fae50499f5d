SELECT claim_id, claim_amount, fraud_risk_score, provider_region,
    row_number() OVER (ORDER BY fraud_risk_score DESC, claim_id, claim_amount, provider_region)
        AS row_rank
FROM warehouse_claims
WHERE high_risk_flag

SELECT provider_id, count(*) AS total_claims, count(*) FILTER (high_risk_flag) AS flagged_claims,
    sum(claim_amount) AS total_amount, avg(fraud_risk_score) AS risk_score,
    max(processing_timestamp) AS last_processed
FROM warehouse_claims
GROUP BY provider_id

-- The totals of each provider's stored claims.
SELECT provider_id, avg(fraud_risk_score) AS mean_score, count(*) AS claims,
    count(*) FILTER (high_risk_flag) AS flagged
FROM store_claims
GROUP BY provider_id

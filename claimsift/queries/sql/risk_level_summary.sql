SELECT
    CASE WHEN fraud_risk_score >= 0.8 THEN 'CRITICAL' WHEN fraud_risk_score >= 0.5 THEN 'HIGH'
        WHEN fraud_risk_score >= 0.3 THEN 'MEDIUM' WHEN fraud_risk_score < 0.3 THEN 'LOW'
        ELSE 'UNSCORED' END AS risk_level,
    count(*) AS claim_count, sum(claim_amount) AS total_amount, avg(fraud_risk_score) AS mean_score,
    count(*) FILTER (synthetic_label_is_fraud IN (0, 1)) AS labelled_count,
    count(*) FILTER (synthetic_label_is_fraud = 1) AS fraud_count,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate
FROM warehouse_claims
GROUP BY risk_level

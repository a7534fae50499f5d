-- The claims with both a stored score and a verdict.
SELECT fraud_risk_score AS score, synthetic_label_is_fraud AS actual, processing_timestamp
FROM warehouse_claims
WHERE fraud_risk_score IS NOT NULL AND synthetic_label_is_fraud IN (0, 1)

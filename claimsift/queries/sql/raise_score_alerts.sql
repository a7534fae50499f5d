SELECT claim_id,
    left(sha256('MODEL_SCORE/claim_id/' || claim_id), 32)::UUID::VARCHAR AS alert_id,
    TIMESTAMPTZ '2025-07-10 00:00:00+00' AS alert_timestamp, 'MODEL_SCORE' AS alert_type,
    if(fraud_risk_score >= 0.8, 'CRITICAL', 'HIGH') AS severity, fraud_risk_score AS fraud_score,
    'Fraud score ' || fraud_risk_score || ' is above 0.5' AS reason, false AS investigated
FROM store_claims
WHERE fraud_risk_score > 0.5
    AND claim_id NOT IN (SELECT claim_id FROM fraud_alerts WHERE alert_type = 'MODEL_SCORE')

SELECT claim_id, fraud_risk_score,
    CASE WHEN fraud_risk_score > 0.7 THEN 'immediate' WHEN fraud_risk_score >= 0.3 THEN 'within_24h'
        WHEN fraud_risk_score < 0.3 THEN 'auto_approve' ELSE 'unscored' END AS review_queue,
    CASE review_queue WHEN 'immediate' THEN processing_timestamp
        WHEN 'within_24h' THEN processing_timestamp + INTERVAL 24 HOUR END AS review_due
FROM store_claims

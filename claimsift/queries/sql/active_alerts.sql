SELECT row_number() OVER (ORDER BY alert_timestamp DESC, alert_id) AS row_rank,
    alert_id, claim_id, alert_timestamp, alert_type, severity, fraud_score, reason
FROM fraud_alerts
WHERE NOT investigated
QUALIFY row_rank <= 100

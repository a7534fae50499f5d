SELECT alert_id, a.claim_id,
    row_number() OVER (PARTITION BY a.claim_id ORDER BY alert_timestamp DESC, alert_id) AS row_rank,
    alert_timestamp, alert_type, severity, investigated, c.claim_id IS NOT NULL AS claim_found,
    patient_id, provider_id, claim_amount, claim_status
FROM fraud_alerts AS a LEFT JOIN store_claims AS c ON a.claim_id = c.claim_id

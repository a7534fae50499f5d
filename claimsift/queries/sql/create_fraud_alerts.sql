SELECT * FROM fraud_alerts
UNION ALL
SELECT alert_id, claim_id, request_ts, alert_type, severity, coalesce(fraud_score, 0),
    coalesce(reason, ''), false, NULL, NULL, NULL, TIMESTAMPTZ '2025-07-10 00:00:00+00'
FROM alert_requests ANTI JOIN fraud_alerts USING (alert_id)
WHERE request_type = 'CREATE' AND length(alert_id) <= 36 AND length(claim_id) <= 36
    AND length(alert_type) <= 50 AND length(severity) <= 20 AND coalesce(length(reason), 0) <= 500
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY request_ts, request_id) = 1

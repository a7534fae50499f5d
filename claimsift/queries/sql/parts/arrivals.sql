-- Accepted and rejected messages on one time line.
SELECT processing_timestamp AS ts, true AS is_claim, high_risk_flag FROM warehouse_claims
UNION ALL SELECT error_timestamp, false, false FROM processing_errors

SELECT 'unknown_provider' AS finding, claim_id AS record_id, provider_id AS bad_value
FROM store_claims ANTI JOIN providers USING (provider_id)
UNION ALL
SELECT 'inactive_provider', claim_id, provider_id
FROM store_claims JOIN providers USING (provider_id) WHERE NOT active
UNION ALL
SELECT 'npi_mismatch', claim_id, billing_npi
FROM store_claims JOIN providers USING (provider_id) WHERE billing_npi <> npi
UNION ALL
SELECT 'unknown_patient', claim_id, patient_id
FROM store_claims ANTI JOIN patients USING (patient_id)
UNION ALL
SELECT 'unknown_claim', alert_id, claim_id FROM fraud_alerts ANTI JOIN store_claims USING (claim_id)

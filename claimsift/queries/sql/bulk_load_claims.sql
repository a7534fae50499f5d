SELECT claim_id, patient_id, provider_id, billing_npi, claim_amount,
    coalesce(diagnosis_codes, []) AS diagnosis_codes,
    coalesce(procedure_codes, []) AS procedure_codes,
    served AS service_date, submitted AS submission_date,
    claim_status, provider_region, patient_age, patient_gender, place_of_service,
    coalesce(notes, '') AS notes, ingest_ts, ingest_ts AS processing_timestamp,
    abs(delay) AS days_to_submission, 0::DOUBLE AS fraud_risk_score, false AS high_risk_flag,
    coalesce(synthetic_label_is_fraud, 0) AS synthetic_label_is_fraud
FROM {{parts/dated_incoming}}
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
    AND claim_amount IS NOT NULL

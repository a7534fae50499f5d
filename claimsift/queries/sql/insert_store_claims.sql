WITH stored AS (
    SELECT *, 0 AS new_diagnoses, 0 AS new_procedures FROM store_claims
    UNION ALL
    SELECT claim_id, patient_id, provider_id, billing_npi, claim_amount, served, submitted,
        claim_status, provider_region, patient_age, patient_gender, place_of_service, ingest_ts,
        NULL, 0, false, TIMESTAMPTZ '2025-07-10 00:00:00+00',
        coalesce(len(diagnosis_codes), 0), coalesce(len(procedure_codes), 0)
    FROM {{parts/screened_incoming}}
    WHERE refusal IS NULL
)
SELECT * EXCLUDE (new_diagnoses, new_procedures),
    new_diagnoses + (SELECT count(*) FROM store_diagnosis_codes WHERE claim_id = stored.claim_id)
        AS diagnosis_rows,
    new_procedures + (SELECT count(*) FROM store_procedure_codes WHERE claim_id = stored.claim_id)
        AS procedure_rows
FROM stored

-- Incoming claims with the reason for which the store refuses them, if it does.
SELECT *, coalesce(violation, CASE
    WHEN row_number() OVER (
        PARTITION BY claim_id
        ORDER BY violation IS NOT NULL, ingest_ts, claim_amount, patient_id, provider_id,
            billing_npi, diagnosis_codes, procedure_codes, service_date, submission_date,
            claim_status, provider_region, patient_age, patient_gender, place_of_service
    ) > 1 THEN 'claim_id is repeated'
    WHEN claim_id IN (SELECT claim_id FROM store_claims) THEN 'claim_id is already stored'
END) AS refusal
FROM (
    SELECT *, CASE
        WHEN claim_id IS NULL THEN 'claim_id is null'
        WHEN patient_id IS NULL THEN 'patient_id is null'
        WHEN provider_id IS NULL THEN 'provider_id is null'
        WHEN claim_amount IS NULL THEN 'claim_amount is null'
        WHEN length(claim_id) > 36 THEN 'claim_id is longer than 36'
        WHEN length(patient_id) > 20 THEN 'patient_id is longer than 20'
        WHEN length(provider_id) > 20 THEN 'provider_id is longer than 20'
        WHEN length(billing_npi) > 20 THEN 'billing_npi is longer than 20'
        WHEN length(claim_status) > 20 THEN 'claim_status is longer than 20'
        WHEN length(provider_region) > 10 THEN 'provider_region is longer than 10'
        WHEN length(patient_gender) > 1 THEN 'patient_gender is longer than 1'
        WHEN length(place_of_service) > 50 THEN 'place_of_service is longer than 50'
        WHEN list_count(diagnosis_codes) < len(diagnosis_codes)
            THEN 'diagnosis_codes has a null item'
        WHEN list_max([length(code) FOR code IN diagnosis_codes]) > 20
            THEN 'diagnosis_codes has an item longer than 20'
        WHEN list_count(procedure_codes) < len(procedure_codes)
            THEN 'procedure_codes has a null item'
        WHEN list_max([length(code) FOR code IN procedure_codes]) > 20
            THEN 'procedure_codes has an item longer than 20'
    END AS violation
    FROM {{parts/dated_incoming}}
)

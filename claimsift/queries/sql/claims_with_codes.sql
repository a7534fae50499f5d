SELECT claim_id, patient_id, provider_id, claim_amount,
    coalesce((
        SELECT list(diagnosis_code ORDER BY code_sequence)
        FROM store_diagnosis_codes WHERE claim_id = stored.claim_id
    ), []) AS diagnosis_codes,
    coalesce((
        SELECT list(procedure_code ORDER BY code_sequence)
        FROM store_procedure_codes WHERE claim_id = stored.claim_id
    ), []) AS procedure_codes
FROM store_claims AS stored

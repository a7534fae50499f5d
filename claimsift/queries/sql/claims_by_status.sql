SELECT claim_id, claim_status,
    row_number() OVER (PARTITION BY claim_status ORDER BY submission_date DESC, claim_id)
        AS row_rank,
    submission_date, patient_id, provider_id, claim_amount
FROM store_claims
QUALIFY row_rank <= 100

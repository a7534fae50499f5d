SELECT row_number() OVER (ORDER BY submission_date DESC, claim_id) AS row_rank,
    claim_id, claim_amount, patient_age, claim_status, submission_date,
    count(*) OVER () AS total_claims
FROM store_claims
QUALIFY row_rank <= 5

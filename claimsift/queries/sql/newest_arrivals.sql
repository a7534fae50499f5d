SELECT claim_id, claim_amount, patient_age, synthetic_label_is_fraud, ingest_ts,
    row_number() OVER (
        ORDER BY ingest_ts DESC, claim_id, claim_amount, patient_age, synthetic_label_is_fraud
    ) AS row_rank
FROM warehouse_claims
QUALIFY row_rank <= 20

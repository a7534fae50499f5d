SELECT claim_id, ingest_ts, processing_timestamp, claim_amount, claim_status, patient_id,
    provider_id, count(*) OVER (PARTITION BY claim_id) AS row_count
FROM warehouse_claims
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY ingest_ts, processing_timestamp, claim_amount, claim_status, patient_id, provider_id
) = 1

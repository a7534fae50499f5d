WITH entries AS (
    SELECT claim_id, 'claim' AS kind, processing_timestamp, last_updated FROM store_claims
    UNION ALL BY NAME SELECT claim_id, 'diagnosis' AS kind FROM store_diagnosis_codes
    UNION ALL BY NAME SELECT claim_id, 'procedure' AS kind FROM store_procedure_codes
)
SELECT claim_id, bool_or(kind = 'claim') AS stored,
       max(processing_timestamp) AS processing_timestamp, max(last_updated) AS last_updated,
       count(*) FILTER (kind = 'diagnosis') AS diagnosis_rows,
       count(*) FILTER (kind = 'procedure') AS procedure_rows
FROM entries
WHERE claim_id NOT IN (
    SELECT claim_id FROM store_claims WHERE processing_timestamp < TIMESTAMPTZ '2025-06-01 00:00:00Z'
    EXCEPT SELECT claim_id FROM fraud_alerts WHERE NOT investigated
)
GROUP BY claim_id

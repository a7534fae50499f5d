SELECT claim_id, code_kind, generate_subscripts(codes, 1) - 1 AS code_sequence,
    unnest(codes) AS code
FROM (
    SELECT claim_id, 'diagnosis' AS code_kind, diagnosis_codes AS codes FROM incoming_claims
    UNION ALL SELECT claim_id, 'procedure', procedure_codes FROM incoming_claims
)
WHERE claim_id IS NOT NULL

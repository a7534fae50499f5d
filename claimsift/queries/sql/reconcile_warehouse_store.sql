WITH latest AS (
    SELECT claim_id, claim_amount, claim_status, count(*) OVER (PARTITION BY claim_id) AS versions
    FROM warehouse_claims
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY processing_timestamp DESC, claim_amount, claim_status
    ) = 1
)
SELECT coalesce(w.claim_id, s.claim_id) AS claim_id,
    CASE WHEN s.claim_id IS NULL THEN 'only_warehouse' WHEN w.claim_id IS NULL THEN 'only_store'
        ELSE 'differs' END AS finding,
    w.claim_amount AS warehouse_amount, s.claim_amount AS store_amount,
    w.claim_status AS warehouse_status, s.claim_status AS store_status,
    coalesce(versions, 0) AS warehouse_rows
FROM latest AS w FULL JOIN store_claims AS s ON w.claim_id = s.claim_id
WHERE w.claim_amount IS DISTINCT FROM s.claim_amount
    OR w.claim_status IS DISTINCT FROM s.claim_status

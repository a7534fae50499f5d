SELECT *, (20000 * claim_count + total_claims) // (2 * total_claims) / 100 AS percentage
FROM (
    SELECT synthetic_label_is_fraud, count(*) AS claim_count,
        (sum(count(*)) OVER ())::BIGINT AS total_claims
    FROM warehouse_claims
    GROUP BY synthetic_label_is_fraud
)

WITH periods AS (
    SELECT ends.patient_id, ends.service_date AS period_end, count(*) AS claim_count,
        count(DISTINCT provider_id) AS provider_count, sum(claim_amount) AS total_amount
    FROM (SELECT DISTINCT patient_id, service_date FROM store_claims) AS ends
    JOIN store_claims AS claims ON claims.patient_id = ends.patient_id
        AND ends.service_date - claims.service_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT *
FROM periods
WHERE claim_count >= 10
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY claim_count DESC, period_end) = 1

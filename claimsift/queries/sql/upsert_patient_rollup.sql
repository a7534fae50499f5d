WITH totals AS (
    SELECT patient_id, count(*) AS claims, sum(claim_amount) AS amount,
        count(*) FILTER (high_risk_flag) AS flagged,
        first(patient_age ORDER BY processing_timestamp DESC, claim_id)
            FILTER (patient_age IS NOT NULL) AS latest_age,
        first(patient_gender ORDER BY processing_timestamp DESC, claim_id)
            FILTER (patient_gender IS NOT NULL) AS latest_gender
    FROM store_claims
    GROUP BY patient_id
)
SELECT patient_id, coalesce(latest_age, patient_age) AS patient_age,
    coalesce(latest_gender, patient_gender) AS patient_gender, member_since,
    coalesce(claims, 0) AS total_claims, coalesce(amount, 0) AS total_claim_amount,
    coalesce(flagged, 0) AS high_risk_claims,
    if(claims > 0, TIMESTAMPTZ '2025-07-10 00:00:00+00', last_updated) AS last_updated
FROM patients FULL JOIN totals USING (patient_id)

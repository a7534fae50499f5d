SELECT claim_id, delay AS days_to_submission,
    coalesce(claim_amount > 5000, false) AS high_amount,
    coalesce(patient_age < 2 AND claim_amount > 10000, false) AS infant_high_amount,
    coalesce(delay > 60, false) AS late_submission,
    high_amount::DOUBLE * 0.3 + infant_high_amount::DOUBLE * 0.4 + late_submission::DOUBLE * 0.2
        AS rule_score,
    rule_score > 0.5 AS high_risk_flag
FROM {{parts/dated_incoming}}

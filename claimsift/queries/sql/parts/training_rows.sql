-- The rows that can be trained on, nothing filled in.
SELECT claim_id, claim_amount, patient_age, days_to_submission,
    status_denied, status_paid, is_er, is_inpatient, synthetic_label_is_fraud::INT AS is_fraud
FROM {{parts/featured_claims}}
WHERE synthetic_label_is_fraud IN (0, 1) AND claim_amount IS NOT NULL AND patient_age IS NOT NULL

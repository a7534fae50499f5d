-- The retraining decision on the report day, and on every day with claims.
WITH sizes AS (
    SELECT run_date,
        count(*) FILTER (NOT is_recent) AS baseline_rows,
        count(*) FILTER (is_recent) AS recent_rows,
        count(*) FILTER (is_recent AND synthetic_label_is_fraud = 1) AS new_fraud_cases
    FROM (
        SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE AS run_date FROM warehouse_claims
        UNION SELECT DATE '2025-07-01'
    )
    LEFT JOIN {{parts/run_cohorts}} USING (run_date)
    GROUP BY run_date
), drift AS (
    SELECT run_date, count(*) FILTER (drifted) AS features
    FROM {{parts/run_drift}} GROUP BY run_date
)
SELECT sizes.*,
    baseline_rows >= 100 AND recent_rows >= 100 AS enough_data,
    CASE WHEN enough_data THEN coalesce(features, 0)::INT END AS drifted_features,
    enough_data AND (drifted_features > 0 OR new_fraud_cases >= 100) AS should_retrain,
    CASE WHEN NOT should_retrain THEN NULL WHEN drifted_features > 0 THEN 'Data drift detected'
        ELSE new_fraud_cases || ' new fraud cases' END AS reason
FROM sizes LEFT JOIN drift USING (run_date)

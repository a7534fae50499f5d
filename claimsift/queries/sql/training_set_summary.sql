WITH feature_values AS (
    UNPIVOT {{parts/training_rows}} ON COLUMNS(* EXCLUDE (claim_id)) INTO NAME column_name VALUE x
), column_names AS (
    SELECT unnest([
        'claim_amount', 'patient_age', 'days_to_submission', 'status_denied', 'status_paid',
        'is_er', 'is_inpatient', 'is_fraud'
    ]) AS column_name, count(*) AS row_count
    FROM {{parts/training_rows}}
)
SELECT column_name, row_count, row_count - count(x) AS null_count, sum(x) AS value_sum,
    avg(x) AS value_mean, median(x) AS value_median
FROM column_names LEFT JOIN feature_values USING (column_name)
GROUP BY column_name, row_count

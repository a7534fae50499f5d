WITH months AS (
    SELECT procedure_code, month_start, count(*) AS claim_count,
        count(*) FILTER (verdict IN (0, 1)) AS labelled_count,
        count(*) FILTER (verdict = 1) AS fraud_count,
        fraud_count / nullif(labelled_count, 0) AS fraud_rate
    FROM (
        SELECT unnest(list_distinct(procedure_codes)) AS procedure_code,
            date_trunc('month', processing_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
            synthetic_label_is_fraud AS verdict
        FROM warehouse_claims
        WHERE processing_timestamp IS NOT NULL
    )
    GROUP BY procedure_code, month_start
)
SELECT later.*, earlier.fraud_rate AS previous_rate
FROM months AS later
LEFT JOIN months AS earlier ON earlier.procedure_code = later.procedure_code
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start

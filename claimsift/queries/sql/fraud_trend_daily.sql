WITH days AS (
    SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS claim_count,
        count(*) FILTER (high_risk_flag) AS flagged_count,
        count(*) FILTER (synthetic_label_is_fraud IN (0, 1)) AS labelled_count,
        count(*) FILTER (synthetic_label_is_fraud = 1) AS fraud_count,
        coalesce(sum(claim_amount) FILTER (synthetic_label_is_fraud = 1), 0) AS fraud_amount
    FROM warehouse_claims
    WHERE processing_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, fraud_count / nullif(labelled_count, 0) AS fraud_rate,
    sum(fraud_count) OVER span / nullif(sum(labelled_count) OVER span, 0) AS fraud_rate_7d
FROM days
WINDOW span AS (ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)

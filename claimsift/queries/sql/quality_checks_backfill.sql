WITH dated AS (
    SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS report_date FROM {{parts/arrivals}}
), calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM dated
)
SELECT report_date,
    count(*) FILTER (is_claim) AS claim_count,
    CASE WHEN claim_count = 0 THEN 'NO_DATA' WHEN claim_count < 10 THEN 'LOW' ELSE 'OK' END
        AS volume_status,
    count(*) FILTER (NOT is_claim) AS error_count,
    if(claim_count > 0, 100 * error_count / (error_count + claim_count), NULL) AS error_rate_pct,
    coalesce(error_rate_pct > 5, false) AS error_warning,
    count(*) FILTER (high_risk_flag) AS high_risk_count,
    claim_count - high_risk_count AS normal_count
FROM calendar LEFT JOIN dated USING (report_date)
GROUP BY report_date

SELECT alert_type, severity, count(*) AS alert_count,
    count(*) FILTER (NOT investigated) AS open_count,
    count(*) FILTER (investigated) AS closed_count,
    count(*) FILTER (NOT investigated AND alert_timestamp < '2025-06-30 08:00:00+00')
        AS overdue_count,
    count(*) FILTER (investigated AND resolution = 'CONFIRMED') / nullif(closed_count, 0)
        AS confirmed_share,
    median((epoch_us(resolution_timestamp) - epoch_us(alert_timestamp)) / 3.6e9)
        FILTER (investigated) AS median_hours
FROM fraud_alerts
GROUP BY alert_type, severity

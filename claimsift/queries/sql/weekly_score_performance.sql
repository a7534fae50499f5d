WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (
        SELECT *, date_trunc('week', processing_timestamp AT TIME ZONE 'UTC')::DATE AS week_start
        FROM {{parts/labelled_scores}}
        WHERE processing_timestamp IS NOT NULL
    )
    WINDOW by_score AS (PARTITION BY week_start ORDER BY score)
)
SELECT week_start, count(*) AS claim_count, count(*) FILTER (actual = 1) AS fraud_count,
    (sum(mid_rank * actual) - fraud_count * (fraud_count + 1) / 2)
        / nullif(fraud_count * (claim_count - fraud_count), 0) AS roc_auc,
    avg((score >= 0.3)::INT) FILTER (actual = 1) AS detection_rate,
    avg((score >= 0.3)::INT) FILTER (actual = 0) AS false_positive_rate
FROM ranked
GROUP BY week_start

WITH members AS (
    SELECT *,
        processing_timestamp BETWEEN '2025-06-24 08:00:00+00' AND '2025-07-01 08:00:00+00' AS recent
    FROM {{parts/labelled_scores}}
    WHERE recent
        OR processing_timestamp BETWEEN '2025-05-02 08:00:00+00' AND '2025-06-01 08:00:00+00'
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM members
    WINDOW by_score AS (PARTITION BY recent ORDER BY score)
), areas AS (
    SELECT recent, count(*) AS n, sum(actual) AS p,
        (sum(mid_rank * actual) - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS area
    FROM ranked
    GROUP BY recent
)
SELECT DATE '2025-07-01' AS run_date,
    coalesce(max(n) FILTER (NOT recent), 0) AS baseline_rows,
    coalesce(max(n) FILTER (recent), 0) AS recent_rows,
    max(area) FILTER (NOT recent) AS baseline_auc, max(area) FILTER (recent) AS recent_auc,
    (baseline_auc - recent_auc) / nullif(baseline_auc, 0) AS relative_drop,
    coalesce(relative_drop > 0.1, false) AS should_retrain
FROM areas

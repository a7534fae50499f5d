-- By the rank sum of the fraud rows, with tied scores sharing their ranks.
SELECT count(*) FILTER (actual = 1) AS fraud_rows, count(*) FILTER (actual = 0) AS other_rows,
    (sum(mid_rank * actual) - fraud_rows * (fraud_rows + 1) / 2)
        / nullif(fraud_rows * other_rows, 0)
        AS roc_auc
FROM (
    SELECT actual, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
    FROM {{parts/labelled_scores}}
)

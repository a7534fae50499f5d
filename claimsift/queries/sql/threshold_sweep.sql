WITH curve AS (
    SELECT DISTINCT score AS threshold,
        count(*) FILTER (actual = 1) OVER (ORDER BY score DESC) AS tp,
        count(*) FILTER (actual = 0) OVER (ORDER BY score DESC) AS fp,
        count(*) FILTER (actual = 1) OVER () AS p,
        count(*) FILTER (actual = 0) OVER () AS n
    FROM {{parts/labelled_scores}}
)
SELECT threshold, tp, fp, tp / (tp + fp) AS precision_score, if(p = 0, 0, tp / p) AS recall_score,
    if(n = 0, 0, fp / n) AS false_positive_rate, 2 * tp / (tp + fp + p) AS f1_score,
    row_number() OVER (ORDER BY f1_score DESC, threshold DESC) = 1 AS is_best
FROM curve

WITH predictions AS (
    SELECT 0.5::DOUBLE AS threshold, actual, (score > 0.5)::INT AS predicted, score
    FROM {{parts/labelled_scores}}
    UNION ALL SELECT 0.3, actual, (score >= 0.3)::INT, score FROM {{parts/labelled_scores}}
), cells AS (
    SELECT unnest([0.5, 0.3])::DOUBLE AS threshold, actual, predicted
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS outcomes (actual, predicted)
)
SELECT cells.*, count(score) AS claim_count
FROM cells LEFT JOIN predictions USING (threshold, actual, predicted)
GROUP BY ALL

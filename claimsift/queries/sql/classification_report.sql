WITH counts AS (
    SELECT threshold, class_name,
        sum(claim_count) FILTER (actual = class AND predicted = class) AS hits,
        sum(claim_count) FILTER (predicted = class) AS calls,
        sum(claim_count) FILTER (actual = class) AS n
    FROM {{confusion_matrix}}
    JOIN (VALUES (0, 'non_fraud'), (1, 'fraud')) AS classes (class, class_name)
        ON class IN (actual, predicted)
    GROUP BY ALL
), scores AS (
    SELECT *, if(calls = 0, 0, hits / calls) AS p, if(n = 0, 0, hits / n) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
        coalesce(n / nullif(sum(n) OVER (PARTITION BY threshold), 0), 0) AS weight
    FROM counts
), lines AS (
    SELECT threshold, class_name, p, r, f, n FROM scores
    UNION ALL SELECT threshold, 'macro_avg', avg(p), avg(r), avg(f), sum(n) FROM scores GROUP BY ALL
    UNION ALL
    SELECT threshold, 'weighted_avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(n)
    FROM scores GROUP BY ALL
)
SELECT threshold, class_name, p AS precision_score, r AS recall_score, f AS f1_score,
    n::BIGINT AS support,
    (SELECT coalesce(sum(hits) / nullif(sum(n), 0), 0)
        FROM counts WHERE threshold = lines.threshold)
        AS accuracy
FROM lines

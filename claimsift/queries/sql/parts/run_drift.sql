-- The Kolmogorov-Smirnov test of each feature in each run.
WITH feature_values AS (
    UNPIVOT (
        SELECT run_date, is_recent, claim_amount, patient_age, days_to_submission,
            status_denied, status_paid, is_er, is_inpatient
        FROM {{parts/run_cohorts}}
    ) ON COLUMNS(* EXCLUDE (run_date, is_recent)) INTO NAME feature VALUE x
), steps AS (
    SELECT run_date, feature,
        sum((NOT is_recent)::INT) OVER upto AS n_upto, sum((NOT is_recent)::INT) OVER whole AS n,
        sum(is_recent::INT) OVER upto AS m_upto, sum(is_recent::INT) OVER whole AS m
    FROM feature_values
    WINDOW whole AS (PARTITION BY run_date, feature),
        upto AS (PARTITION BY run_date, feature ORDER BY x)
), gaps AS (
    SELECT run_date, feature, n, m, max(abs(n_upto / n - m_upto / m)) AS d,
        d * sqrt(n * m / (n + m)) AS scaled
    FROM steps
    WHERE n >= 10 AND m >= 10
    GROUP BY run_date, feature, n, m
), tails AS (
    SELECT *,
        list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)])
            AS tail
    FROM gaps
)
SELECT run_date, feature, n::BIGINT AS baseline_count, m::BIGINT AS recent_count, d AS ks_statistic,
    CASE WHEN scaled < 0.2 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE least(tail, 1) END AS p_value,
    p_value < 0.05 AS drifted
FROM tails

-- Rounded as a decimal: rounding a double scales it first, which can lift it onto a half.
SELECT
    row_number() OVER (
        ORDER BY round(mean_score::VARCHAR::DECIMAL(38, 20), 9) DESC, claims DESC, provider_id
    ) AS row_rank,
    provider_id, provider_name, mean_score AS risk_score, claims AS total_claims,
    flagged AS flagged_claims
FROM {{parts/provider_totals}} LEFT JOIN providers USING (provider_id)
QUALIFY row_rank <= 100

WITH everyone AS (
    SELECT provider_id, npi, provider_name, provider_type, region, active, last_updated
    FROM providers
    UNION ALL
    SELECT provider_id, billing_npi, NULL, NULL, provider_region, NULL, NULL
    FROM store_claims ANTI JOIN providers USING (provider_id)
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY processing_timestamp DESC, claim_id
    ) = 1
)
SELECT provider_id, npi, provider_name, provider_type, region, active, mean_score AS risk_score,
    coalesce(claims, 0) AS total_claims, coalesce(flagged, 0) AS flagged_claims,
    if(claims > 0, TIMESTAMPTZ '2025-07-10 00:00:00+00', last_updated) AS last_updated
FROM everyone LEFT JOIN {{parts/provider_totals}} USING (provider_id)

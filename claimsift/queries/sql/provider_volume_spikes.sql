WITH weeks AS (
    SELECT provider_id,
        date_trunc('week', processing_timestamp AT TIME ZONE 'UTC')::DATE AS week_start,
        count(DISTINCT claim_id) AS claim_count
    FROM warehouse_claims
    WHERE processing_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, coalesce(sum(earlier.claim_count), 0)::BIGINT AS prior_count
FROM weeks AS later
LEFT JOIN weeks AS earlier ON earlier.provider_id = later.provider_id
    AND later.week_start - earlier.week_start BETWEEN 7 AND 28
WHERE later.claim_count >= 10 AND later.week_start >= (SELECT min(week_start) + 28 FROM weeks)
GROUP BY ALL
HAVING later.claim_count > prior_count

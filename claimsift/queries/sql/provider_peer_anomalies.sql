WITH means AS (
    SELECT provider_id, provider_type, count(*) AS claim_count, avg(claim_amount) AS mean_amount
    FROM warehouse_claims JOIN providers USING (provider_id)
    WHERE provider_type IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
), peers AS (
    SELECT provider_type, avg(mean_amount) AS peer_mean, stddev_pop(mean_amount) AS peer_stddev
    FROM means
    GROUP BY ALL
)
SELECT *, (mean_amount - peer_mean) / nullif(peer_stddev, 0) AS z_score,
    coalesce(z_score > 3, false) AS is_anomaly
FROM means JOIN peers USING (provider_type)

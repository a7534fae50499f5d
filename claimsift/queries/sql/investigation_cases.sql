WITH RECURSIVE suspects AS (
    SELECT *
    FROM store_claims
    WHERE claim_id IN (SELECT claim_id FROM fraud_alerts WHERE NOT investigated)
), links AS (
    SELECT a.claim_id, b.claim_id AS other
    FROM suspects AS a
    JOIN suspects AS b ON a.patient_id = b.patient_id OR a.provider_id = b.provider_id
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.claim_id, links.other
    FROM reachable JOIN links ON links.claim_id = reachable.other
)
SELECT reachable.claim_id, min(other) AS case_id, count(*) AS case_claims,
    count(DISTINCT provider_id) AS case_providers, sum(claim_amount) AS case_amount
FROM reachable JOIN suspects ON suspects.claim_id = other
GROUP BY ALL

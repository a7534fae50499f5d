SELECT refusal, count(*) AS row_count, min(claim_id) AS example_claim_id
FROM {{parts/screened_incoming}}
WHERE refusal IS NOT NULL
GROUP BY refusal

SELECT *
FROM {{parts/run_decisions}}
WHERE run_date IN (SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE FROM warehouse_claims)

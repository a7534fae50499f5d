WITH verdicts AS (
    SELECT *
    FROM alert_requests
    WHERE request_type = 'RESOLVE' AND resolution IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY request_ts DESC, request_id DESC) = 1
)
SELECT a.* REPLACE (
    if(request_ts IS NULL, a.investigated, true) AS investigated,
    if(request_ts IS NULL, a.investigator_id, v.investigator_id) AS investigator_id,
    coalesce(v.resolution, a.resolution) AS resolution,
    coalesce(request_ts, resolution_timestamp) AS resolution_timestamp,
    coalesce(request_ts, last_updated) AS last_updated
)
FROM fraud_alerts AS a
LEFT JOIN verdicts AS v ON a.alert_id = v.alert_id AND request_ts > last_updated

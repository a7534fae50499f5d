-- Incoming claims with their dates read.
SELECT *, submitted - served AS delay
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(service_date, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(service_date AS DATE) END AS served,
        CASE WHEN regexp_full_match(submission_date, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(submission_date AS DATE) END AS submitted
    FROM incoming_claims
)

SELECT error, count(*) AS error_count, row_number() OVER (ORDER BY count(*) DESC, error) AS row_rank
FROM processing_errors
WHERE error_timestamp BETWEEN '2025-07-01 00:00:00+00' AND '2025-07-01 08:00:00+00'
GROUP BY error

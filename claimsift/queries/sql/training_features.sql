SELECT * REPLACE (
    coalesce(days_to_submission, median(days_to_submission) OVER (), 0) AS days_to_submission
)
FROM {{parts/training_rows}}

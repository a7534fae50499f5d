SELECT * EXCLUDE (run_date) FROM {{parts/run_drift}} WHERE run_date = DATE '2025-07-01'

SELECT * FROM {{parts/run_decisions}} WHERE run_date = DATE '2025-07-01'

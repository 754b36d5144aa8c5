-- with: transactions, customers, fact, flow_counts
SELECT CAST(step_no AS INTEGER) AS step_no, step, rows_written, 'SUCCESS' AS status, 'medallion-run' AS run_id,
  TIMESTAMP '2025-01-01 00:00:00' AS logged_ts
FROM flow_counts

-- with: transactions
SELECT count(*) AS total_rows, min(transaction_date) AS min_date, max(transaction_date) AS max_date,
  sum(amount_usd) AS total_volume_usd, count(*) FILTER (WHERE risk_flag = 1) AS flagged_count,
  count(*) FILTER (WHERE status_clean = 'COMPLETED') AS completed, count(*) FILTER (WHERE status_clean = 'FAILED') AS failed,
  count(*) FILTER (WHERE status_clean = 'PENDING') AS pending, count(*) FILTER (WHERE status_clean = 'REVERSED') AS reversed,
  count(*) FILTER (WHERE status_clean = 'UNKNOWN') AS unknown
FROM silver

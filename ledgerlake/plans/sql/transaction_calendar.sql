-- with: transactions
SELECT transaction_id, CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
  CAST(day(transaction_date) AS INTEGER) AS txn_day, CAST(quarter(transaction_date) AS INTEGER) AS txn_quarter,
  CAST(hour(transaction_ts) AS INTEGER) AS txn_hour,
  CASE WHEN transaction_date IS NULL THEN NULL WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM typed

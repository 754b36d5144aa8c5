SELECT load_date, count(*) AS total_rows, count(*) FILTER (WHERE lag IS NULL) AS undated_rows,
  count(*) FILTER (WHERE lag > 1) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
  SELECT load_date, load_date - CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS lag
  FROM bank_transactions)
GROUP BY load_date

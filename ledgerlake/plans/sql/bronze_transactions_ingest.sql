SELECT transaction_id, customer_id, product_id, product_category, transaction_date, transaction_time, transaction_ts,
  amount, currency, amount_usd, fee_charged, net_amount_usd, channel, status, country, risk_flag, is_international,
  reference_number, source_system, ingestion_ts, load_date AS batch_date, CAST(year(load_date) AS INTEGER) AS year,
  CAST(month(load_date) AS INTEGER) AS month, CAST(day(load_date) AS INTEGER) AS day, source_file, landed_ts AT TIME ZONE 'UTC' AS landed_ts,
  TIMESTAMP '2025-01-01 00:00:00' AS bronze_ingestion_ts
FROM bank_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false)

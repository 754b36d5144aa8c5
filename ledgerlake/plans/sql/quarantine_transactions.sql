SELECT transaction_id, customer_id, product_id, product_category, transaction_date, transaction_time, transaction_ts,
  amount, currency, amount_usd, fee_charged, net_amount_usd, channel, status, country, risk_flag, is_international,
  reference_number, batch_date, source_system, ingestion_ts, source_file, load_date, landed_ts AT TIME ZONE 'UTC' AS landed_ts,
  'Invalid data' AS quarantine_reason,
  list_filter([CASE WHEN transaction_id IS NULL THEN 'id_missing' END,
               CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
               CASE WHEN NOT coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false) THEN 'amount_usd_invalid' END],
              lambda x: x IS NOT NULL) AS failed_rules,
  TIMESTAMP '2025-01-01 00:00:00' AS quarantined_ts
FROM bank_transactions
WHERE NOT (transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false))

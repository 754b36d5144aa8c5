-- with: transactions
SELECT transaction_id, customer_id, product_id, product_category, transaction_date, transaction_time, transaction_ts,
  amount, currency, amount_usd, fee_charged, net_amount_usd, channel, status, country, risk_flag, is_international,
  reference_number, source_system, ingestion_ts, batch_date, source_file, landed_ts
FROM dedup

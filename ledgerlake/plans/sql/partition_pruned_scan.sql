SELECT transaction_id, customer_id, amount_usd, status, load_date AS batch_date, source_file, landed_ts AT TIME ZONE 'UTC' AS landed_ts
FROM bank_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false)
  AND load_date = DATE '2024-07-01'

SELECT load_date AS batch_date, count(*) AS row_count
FROM bank_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false)
GROUP BY load_date

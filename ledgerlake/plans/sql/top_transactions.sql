-- with: transactions
SELECT CAST(row_number() OVER (ORDER BY amount_usd DESC NULLS LAST, transaction_id) AS INTEGER) AS rank_no,
  transaction_id, customer_id, transaction_date, amount_usd, currency, status_clean
FROM silver ORDER BY amount_usd DESC NULLS LAST, transaction_id LIMIT 100

-- with: transactions
SELECT transaction_id, customer_id, transaction_date, amount_usd, status_clean, batch_date FROM silver

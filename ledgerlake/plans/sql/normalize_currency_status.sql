-- with: transactions
SELECT transaction_id, currency, status, status_clean FROM norm

-- with: transactions, customers
SELECT s.customer_id, count(*) AS expired_txns, sum(s.amount_usd) AS expired_volume_usd,
  min(s.transaction_date) AS first_txn_date, max(s.transaction_date) AS last_txn_date
FROM silver s JOIN dim d ON d.customer_id = s.customer_id
  AND d.effective_start_date <= s.transaction_date AND s.transaction_date < d.effective_end_date
WHERE s.status_clean = 'COMPLETED' AND d.kyc_status = 'Expired'
GROUP BY s.customer_id

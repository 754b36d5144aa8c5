-- with: transactions, customers
SELECT s.transaction_id, s.customer_id, s.transaction_date, d.scd_version, d.segment, d.risk_rating, d.kyc_status
FROM silver s LEFT JOIN dim d ON d.customer_id = s.customer_id
  AND d.effective_start_date <= s.transaction_date AND s.transaction_date < d.effective_end_date

-- with: transactions, customers
SELECT s.transaction_id,
  CASE WHEN s.amount > 500000 OR (s.amount > 0.85 * p.max_transaction_amount AND c.risk_rating = 'High') THEN 1 ELSE 0 END AS derived_risk_flag
FROM silver s
LEFT JOIN products_dim p ON p.product_id = s.product_id
LEFT JOIN (SELECT * FROM dim WHERE is_current = 1) c ON c.customer_id = s.customer_id

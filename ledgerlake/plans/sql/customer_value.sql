-- with: transactions, customers, fact
SELECT customer_id, lifetime_value,
  CASE WHEN lifetime_value > 100000 THEN 'gold' WHEN lifetime_value > 50000 THEN 'silver' ELSE 'bronze' END AS value_tier,
  last_txn_date, CAST(DATE '2025-01-01' - last_txn_date AS INTEGER) AS days_since_last,
  CASE WHEN last_txn_date IS NULL THEN NULL WHEN DATE '2025-01-01' - last_txn_date > 180 THEN 'HIGH'
       WHEN DATE '2025-01-01' - last_txn_date > 90 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk
FROM (
  SELECT customer_id, coalesce(sum(amount_usd) FILTER (WHERE is_completed = 1), 0) AS lifetime_value, max(transaction_date) AS last_txn_date
  FROM fact GROUP BY customer_id)

-- with: transactions, customers, fact
SELECT customer_id, customer_segment, customer_risk_rating, customer_country, count(*) AS total_txns,
  sum(amount_usd) AS total_volume, CAST(sum(amount_usd) AS DOUBLE) / count(amount_usd) AS avg_txn,
  max(transaction_date) AS last_txn_date, CAST(sum(is_suspicious) AS BIGINT) AS suspicious_count,
  CASE WHEN sum(amount_usd) > 100000 THEN 'HIGH' WHEN sum(amount_usd) > 50000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM fact GROUP BY ALL

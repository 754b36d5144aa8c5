-- with: transactions, customers, fact
SELECT transaction_date, customer_country, product_category, total_txns, flagged_txns, total_volume, avg_risk_score, risk_rate,
  CASE WHEN risk_rate > 10 THEN 'CRITICAL' WHEN risk_rate > 5 THEN 'HIGH' ELSE 'LOW' END AS risk_level
FROM (
  SELECT transaction_date, customer_country, product_category, count(*) AS total_txns,
    CAST(sum(is_suspicious) AS BIGINT) AS flagged_txns, sum(amount_usd) AS total_volume,
    CAST(sum(round(anomaly_score * 10)) AS DOUBLE) / (count(anomaly_score) * 10.0) AS avg_risk_score,
    ((20000 * sum(is_suspicious) + count(*)) // (2 * count(*))) / 100.0 AS risk_rate
  FROM fact GROUP BY ALL)

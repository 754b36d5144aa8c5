-- with: transactions
, counted AS (
  SELECT transaction_id, customer_id, transaction_ts, amount_usd,
    count(*) OVER last_day AS window_txns, CAST(sum(amount_usd) OVER last_day AS DECIMAL(28,2)) AS window_volume_usd
  FROM silver WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount_usd <= 100000
  WINDOW last_day AS (PARTITION BY customer_id ORDER BY transaction_ts
    RANGE BETWEEN INTERVAL 86399999999 MICROSECOND PRECEDING AND CURRENT ROW)
)
SELECT * FROM counted WHERE window_volume_usd > 100000

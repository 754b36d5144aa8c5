-- with: transactions, customers, fact
SELECT transaction_date, txn_year, txn_month, customer_segment, product_category, customer_country,
  count(*) AS total_transactions, CAST(sum(is_completed) AS BIGINT) AS completed_count, CAST(sum(is_failed) AS BIGINT) AS failed_count,
  sum(amount_usd) AS total_volume_usd, CAST(sum(amount_usd) AS DOUBLE) / count(amount_usd) AS avg_txn_value,
  count(DISTINCT customer_id) AS unique_customers,
  ((20000 * sum(is_completed) + count(*)) // (2 * count(*))) / 100.0 AS success_rate
FROM fact GROUP BY ALL

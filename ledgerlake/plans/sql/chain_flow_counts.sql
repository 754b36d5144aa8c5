-- Row counts of every table the batch flow writes, in step order.
flow_counts AS (
  SELECT 1 AS step_no, 'bronze_transactions' AS step, (SELECT count(*) FROM bronze) AS rows_written
  UNION ALL SELECT 2, 'quarantine_transactions', (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM bronze)
  UNION ALL SELECT 3, 'silver_transactions', (SELECT count(*) FROM silver)
  UNION ALL SELECT 4, 'silver_customers', (SELECT count(*) FROM dim)
  UNION ALL SELECT 5, 'gold_fact_transactions', (SELECT count(*) FROM fact)
  UNION ALL SELECT 6, 'gold_daily_kpi', (SELECT count(*) FROM (SELECT DISTINCT transaction_date, txn_year, txn_month, customer_segment, product_category FROM fact))
  UNION ALL SELECT 7, 'gold_customer_360', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_segment, customer_risk_rating, customer_country FROM fact))
  UNION ALL SELECT 8, 'gold_risk_dashboard', (SELECT count(*) FROM (SELECT DISTINCT transaction_date, customer_country, product_category FROM fact))
)

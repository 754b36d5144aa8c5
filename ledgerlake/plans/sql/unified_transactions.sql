-- with: transactions, events
SELECT transaction_id AS event_id, customer_id, product_id, amount_usd, currency, channel, status_clean, is_completed, is_failed,
  is_suspicious, anomaly_score, batch_date, 'batch' AS source_type, silver_processed_ts AS processed_ts
FROM silver
UNION ALL
SELECT event_id, customer_id, product_id, CAST(round(CAST(amount_usd AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)), currency, channel,
  status_clean, is_completed, is_failed, is_suspicious, anomaly_score, DATE '2024-01-15', 'streaming', TIMESTAMP '2025-01-01 00:00:00'
FROM stream_scored

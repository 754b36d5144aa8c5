-- The gold fact over the silver and customer chains (needs both).
fact AS (
  SELECT s.transaction_id, s.customer_id, s.product_id, s.amount_usd, s.amount_usd_fx_adjusted, s.fee_charged,
    s.net_amount_usd, s.transaction_date, s.transaction_ts, s.txn_year, s.txn_month, s.txn_hour, s.currency, s.channel,
    s.status_clean, s.is_completed, s.is_failed, s.is_international, s.amount_band, s.risk_flag, s.anomaly_score,
    s.is_suspicious, coalesce(c.segment, 'Unknown') AS customer_segment,
    coalesce(c.risk_rating, 'Unknown') AS customer_risk_rating, coalesce(c.country, s.country) AS customer_country,
    coalesce(p.category, s.product_category) AS product_category, s.batch_date,
    TIMESTAMP '2025-01-01 00:00:00' AS gold_processed_ts
  FROM silver s
  LEFT JOIN (SELECT * FROM dim WHERE is_current = 1) c ON s.customer_id = c.customer_id
  LEFT JOIN products_dim p ON s.product_id = p.product_id
  WHERE s.status_clean <> 'UNKNOWN'
)

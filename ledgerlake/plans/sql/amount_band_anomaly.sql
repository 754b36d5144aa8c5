-- with: transactions
SELECT transaction_id, amount_band,
  (5 * risk_flag + CASE WHEN amount_band = 'large' THEN 4 ELSE 0 END) / 10.0 AS anomaly_score,
  CASE WHEN status_clean = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed,
  CASE WHEN status_clean = 'FAILED' THEN 1 ELSE 0 END AS is_failed,
  CASE WHEN risk_flag = 1 OR amount_usd > 100000 THEN 1 ELSE 0 END AS is_suspicious
FROM scored

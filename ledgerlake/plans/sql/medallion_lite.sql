SELECT transaction_date, count(*) AS total_txns,
  sum(CASE WHEN regexp_full_match(amount_usd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount_usd AS DECIMAL(18,2)) END) AS total_volume,
  CAST(sum(CASE WHEN risk_flag = '1' THEN 1 ELSE 0 END) AS BIGINT) AS suspicious_count
FROM bank_transactions GROUP BY transaction_date

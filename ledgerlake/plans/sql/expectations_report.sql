SELECT rule, action, failed_rows, total_rows FROM (
  SELECT 'valid_id' AS rule, 'drop' AS action, count(*) FILTER (WHERE transaction_id IS NULL) AS failed, count(*) AS total, 1 AS o FROM bank_transactions
  UNION ALL SELECT 'valid_amount', 'drop', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(amount_usd) AS DECIMAL(38,10)) >= 0, false)), count(*), 2 FROM bank_transactions
  UNION ALL SELECT 'valid_currency', 'warn', count(*) FILTER (WHERE NOT coalesce(upper(regexp_replace(currency, '\s', '', 'g')) IN ('USD', 'INR', 'GBP', 'EUR', 'SGD', 'AED', 'AUD'), false)), count(*), 3 FROM bank_transactions
  UNION ALL SELECT 'valid_status', 'warn', count(*) FILTER (WHERE NOT coalesce(upper(status) IN ('COMPLETED', 'FAILED', 'PENDING', 'REVERSED'), false)), count(*), 4 FROM bank_transactions
  UNION ALL SELECT 'valid_date', 'warn', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(transaction_date AS DATE) IS NOT NULL, false)), count(*), 5 FROM bank_transactions
) t(rule, action, failed_rows, total_rows, o)

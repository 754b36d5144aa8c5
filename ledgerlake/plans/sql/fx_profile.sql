SELECT quote_currency, count(DISTINCT rate_date) AS trading_days, count(*) AS rows,
  CAST(min(r) AS DECIMAL(18,4)) AS min_rate, CAST(max(r) AS DECIMAL(18,4)) AS max_rate,
  CAST(round(sum(r) / count(r), 4) AS DECIMAL(18,4)) AS mean_rate
FROM (
  SELECT quote_currency,
    CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rate_date AS DATE) END AS rate_date,
    TRY_CAST(exchange_rate AS DECIMAL(18,6)) AS r, regexp_full_match(exchange_rate, '-?[0-9]+(\.[0-9]+)?') AS is_num
  FROM fx_rates)
WHERE rate_date IS NOT NULL AND coalesce(is_num, false)
GROUP BY quote_currency

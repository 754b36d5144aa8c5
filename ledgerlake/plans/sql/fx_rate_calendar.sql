-- with: transactions
, days AS (
  SELECT f.quote_currency, CAST(unnest(generate_series(f.first_date, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM (SELECT quote_currency, min(rate_date) AS first_date FROM fx_parsed WHERE rate_date <= DATE '2024-12-31' GROUP BY 1) f
),
asof_day AS (
  SELECT d.quote_currency, d.calendar_date, max(p.rate_date) AS rate_date
  FROM days d JOIN fx_parsed p ON p.quote_currency = d.quote_currency AND p.rate_date <= d.calendar_date
  GROUP BY 1, 2
)
SELECT a.quote_currency, a.calendar_date, a.rate_date, p.fx_rate,
  CASE WHEN a.rate_date <> a.calendar_date THEN 1 ELSE 0 END AS is_filled
FROM asof_day a JOIN fx_parsed p ON p.quote_currency = a.quote_currency AND p.rate_date = a.rate_date

-- with: transactions
, matched AS (
  SELECT n.transaction_id, n.currency, n.transaction_date, n.amount, max(p.rate_date) AS fx_rate_date
  FROM norm n LEFT JOIN fx_parsed p ON p.quote_currency = n.currency AND p.rate_date <= n.transaction_date
  GROUP BY 1, 2, 3, 4
),
rated AS (
  SELECT m.*, coalesce(p.fx_rate, CAST(1 AS DECIMAL(18,6))) AS fx_rate,
    CAST(round(m.amount * 100) AS HUGEINT) AS a_c, CAST(round(coalesce(p.fx_rate, 1) * 1000000) AS HUGEINT) AS r_m
  FROM matched m LEFT JOIN fx_parsed p ON p.quote_currency = m.currency AND p.rate_date = m.fx_rate_date
)
SELECT transaction_id, currency, transaction_date, fx_rate_date, fx_rate,
  CAST(CAST(CASE WHEN r_m <> 0 THEN sign(a_c) * ((2 * abs(a_c) * 1000000 + r_m) // (2 * r_m)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd_asof
FROM rated

-- with: transactions
, matched AS (
  SELECT s.transaction_id, s.currency, s.transaction_date, s.amount, s.amount_usd, max(p.rate_date) AS fx_rate_date
  FROM silver s LEFT JOIN fx_parsed p ON p.quote_currency = s.currency AND p.rate_date <= s.transaction_date
  GROUP BY ALL
),
rated AS (
  SELECT m.*, CAST(round(m.amount * 100) AS HUGEINT) AS a_c, CAST(round(coalesce(p.fx_rate, 1) * 1000000) AS HUGEINT) AS r_m
  FROM matched m LEFT JOIN fx_parsed p ON p.quote_currency = m.currency AND p.rate_date = m.fx_rate_date
),
conv AS (
  SELECT *, CAST(CAST(CASE WHEN r_m <> 0 THEN sign(a_c) * ((2 * abs(a_c) * 1000000 + r_m) // (2 * r_m)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd_asof
  FROM rated
)
SELECT transaction_date, currency, count(*) AS txn_count, sum(amount) AS local_volume, sum(amount_usd_asof) AS usd_volume_asof,
  sum(amount_usd) AS usd_volume_reported
FROM conv WHERE transaction_date IS NOT NULL GROUP BY ALL

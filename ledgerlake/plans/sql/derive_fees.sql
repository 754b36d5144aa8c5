-- with: transactions, customers
, matched AS (
  SELECT s.transaction_id, s.product_id, s.currency, s.amount, max(p.rate_date) AS fx_rate_date
  FROM silver s LEFT JOIN fx_parsed p ON p.quote_currency = s.currency AND p.rate_date <= s.transaction_date
  GROUP BY ALL
),
ints AS (
  SELECT m.transaction_id, m.currency,
    CAST(round(m.amount * 100) AS HUGEINT) AS a_c,
    CAST(round(coalesce(p.fx_rate, 1) * 1000000) AS HUGEINT) AS r_m,
    CAST(round(d.fee_percentage * 10000) AS HUGEINT) AS f_b
  FROM matched m LEFT JOIN fx_parsed p ON p.quote_currency = m.currency AND p.rate_date = m.fx_rate_date
  LEFT JOIN products_dim d ON d.product_id = m.product_id
),
cents AS (
  SELECT transaction_id, currency,
    -- fee in cents = a_c * f_b / 1e6; USD cents = a_c * 1e6 / r_m; fee USD cents = a_c * f_b / r_m
    sign(a_c * f_b) * ((2 * abs(a_c * f_b) + 1000000) // 2000000) AS fee_local_c,
    CASE WHEN r_m <> 0 THEN sign(a_c) * ((2 * abs(a_c) * 1000000 + r_m) // (2 * r_m)) END AS usd_c,
    CASE WHEN r_m <> 0 THEN sign(a_c * f_b) * ((2 * abs(a_c * f_b) + r_m) // (2 * r_m)) END AS fee_usd_c
  FROM ints
)
SELECT transaction_id,
  CAST(CAST(fee_local_c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS fee_local,
  CAST(CAST(usd_c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS usd_amount,
  CAST(CAST(fee_usd_c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS fee_usd,
  CAST(CAST(usd_c - fee_usd_c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS net_usd,
  CASE WHEN currency = 'USD' THEN 0 ELSE 1 END AS is_international_derived
FROM cents

-- with: transactions
, published AS (
  SELECT quote_currency, CAST(rate_date AS DATE) AS rate_date, CAST(exchange_rate AS DECIMAL(18,6)) AS rate, ingestion_ts
  FROM fx_rates
  WHERE regexp_full_match(exchange_rate, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(rate_date AS DATE) IS NOT NULL
),
revised AS (
  SELECT DISTINCT quote_currency, rate_date,
    first_value(rate) OVER (PARTITION BY quote_currency, rate_date ORDER BY ingestion_ts, rate DESC) AS first_rate,
    first_value(rate) OVER (PARTITION BY quote_currency, rate_date ORDER BY ingestion_ts DESC, rate DESC) AS final_rate
  FROM published QUALIFY first_rate <> final_rate
),
used AS (
  SELECT n.transaction_id, n.currency, CAST(n.amount * 100 AS HUGEINT) AS cents, max(p.rate_date) AS rate_date
  FROM norm n JOIN published p ON p.quote_currency = n.currency AND p.rate_date <= n.transaction_date
  GROUP BY ALL
),
valued AS (
  SELECT r.*, u.transaction_id,
    CASE WHEN r.first_rate <> 0 THEN sign(cents) * ((2 * abs(cents) * 1000000 + CAST(r.first_rate * 1000000 AS HUGEINT)) // (2 * CAST(r.first_rate * 1000000 AS HUGEINT))) END AS first_cents,
    CASE WHEN r.final_rate <> 0 THEN sign(cents) * ((2 * abs(cents) * 1000000 + CAST(r.final_rate * 1000000 AS HUGEINT)) // (2 * CAST(r.final_rate * 1000000 AS HUGEINT))) END AS final_cents
  FROM revised r LEFT JOIN used u ON u.currency = r.quote_currency AND u.rate_date = r.rate_date
)
SELECT quote_currency, rate_date, first_rate, final_rate, count(transaction_id) AS affected_txns,
  CAST(coalesce(sum(first_cents), 0) AS DECIMAL(30,0)) / 100 AS usd_at_first_rate,
  CAST(coalesce(sum(final_cents), 0) AS DECIMAL(30,0)) / 100 AS usd_at_final_rate,
  CAST(coalesce(sum(final_cents), 0) - coalesce(sum(first_cents), 0) AS DECIMAL(30,0)) / 100 AS usd_change
FROM valued GROUP BY ALL

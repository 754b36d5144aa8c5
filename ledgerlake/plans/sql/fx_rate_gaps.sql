-- with: transactions
, days AS (
  SELECT f.quote_currency, CAST(unnest(generate_series(f.first_date, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM (SELECT quote_currency, min(rate_date) AS first_date FROM fx_parsed WHERE rate_date <= DATE '2024-12-31' GROUP BY 1) f
),
cal AS (
  SELECT d.quote_currency, d.calendar_date, max(p.rate_date) AS rate_date
  FROM days d JOIN fx_parsed p ON p.quote_currency = d.quote_currency AND p.rate_date <= d.calendar_date
  GROUP BY 1, 2
),
flagged AS (SELECT *, rate_date <> calendar_date AS filled FROM cal),
islands AS (
  SELECT quote_currency, calendar_date - CAST(row_number() OVER (PARTITION BY quote_currency ORDER BY calendar_date) AS INTEGER) AS k
  FROM flagged WHERE filled
),
runs AS (
  SELECT quote_currency, max(n) AS longest FROM (SELECT quote_currency, k, count(*) AS n FROM islands GROUP BY 1, 2) GROUP BY 1
)
SELECT f.quote_currency, count(*) FILTER (WHERE NOT f.filled) AS published_days,
  count(*) FILTER (WHERE f.filled AND isodow(f.calendar_date) <= 5) AS missing_weekdays,
  CAST(coalesce(max(r.longest), 0) AS INTEGER) AS longest_filled_run, max(f.rate_date) AS last_rate_date
FROM flagged f LEFT JOIN runs r USING (quote_currency)
GROUP BY f.quote_currency

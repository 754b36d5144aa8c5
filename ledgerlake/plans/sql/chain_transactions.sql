-- Landed transactions -> bronze -> latest row per id -> typed -> normalised -> silver, in DuckDB.
bronze AS (
  SELECT transaction_id, customer_id, product_id, product_category, transaction_date, transaction_time,
         transaction_ts, amount, currency, amount_usd, fee_charged, net_amount_usd, channel, status, country,
         risk_flag, is_international, reference_number, source_system, ingestion_ts,
         load_date AS batch_date, source_file, landed_ts AT TIME ZONE 'UTC' AS landed_ts
  FROM bank_transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND coalesce(regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?'), false)
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY landed_ts DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
        product_category DESC NULLS LAST, transaction_date DESC NULLS LAST, transaction_time DESC NULLS LAST,
        transaction_ts DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
        amount_usd DESC NULLS LAST, fee_charged DESC NULLS LAST, net_amount_usd DESC NULLS LAST,
        channel DESC NULLS LAST, status DESC NULLS LAST, country DESC NULLS LAST, risk_flag DESC NULLS LAST,
        is_international DESC NULLS LAST, reference_number DESC NULLS LAST, source_system DESC NULLS LAST,
        ingestion_ts DESC NULLS LAST, batch_date DESC, source_file DESC) AS rn
    FROM bronze) WHERE rn = 1
),
typed AS (
  SELECT transaction_id, customer_id, product_id, product_category,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
    transaction_time,
    CASE WHEN regexp_full_match(transaction_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(transaction_ts AS TIMESTAMP) END AS transaction_ts,
    CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amount,
    currency,
    CASE WHEN regexp_full_match(trim(amount_usd), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount_usd) AS DECIMAL(18,2)) END AS amount_usd,
    CASE WHEN regexp_full_match(trim(fee_charged), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fee_charged) AS DECIMAL(18,2)) END AS fee_charged,
    CASE WHEN regexp_full_match(trim(net_amount_usd), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(net_amount_usd) AS DECIMAL(18,2)) END AS net_amount_usd,
    channel, status, country,
    CASE WHEN regexp_full_match(risk_flag, '-?[0-9]+') THEN TRY_CAST(risk_flag AS INTEGER) END AS risk_flag,
    CASE WHEN regexp_full_match(is_international, '-?[0-9]+') THEN TRY_CAST(is_international AS INTEGER) END AS is_international,
    reference_number, source_system, ingestion_ts, batch_date
  FROM dedup
),
norm AS (
  SELECT * REPLACE (upper(trim(currency)) AS currency),
    CASE WHEN upper(status) IN ('COMPLETED', 'FAILED', 'PENDING', 'REVERSED') THEN upper(status) ELSE 'UNKNOWN' END AS status_clean
  FROM typed
),
fx_parsed AS (
  SELECT quote_currency, rate_date, fx_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY quote_currency, rate_date ORDER BY ingestion_ts DESC, fx_rate DESC NULLS LAST) AS rn
    FROM (
      SELECT quote_currency,
        CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rate_date AS DATE) END AS rate_date,
        regexp_full_match(exchange_rate, '-?[0-9]+(\.[0-9]+)?') AS is_num,
        TRY_CAST(exchange_rate AS DECIMAL(18,6)) AS fx_rate, ingestion_ts
      FROM fx_rates)
    WHERE rate_date IS NOT NULL AND coalesce(is_num, false)) WHERE rn = 1
),
fx_latest AS (
  SELECT quote_currency AS fx_currency, rate_date, fx_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY quote_currency ORDER BY rate_date DESC) AS rn FROM fx_parsed) WHERE rn = 1
),
enriched AS (
  SELECT n.*, l.fx_currency, coalesce(l.fx_rate, CAST(1 AS DECIMAL(18,6))) AS fx_rate,
    CAST(round(n.amount * 100) AS HUGEINT) AS amount_cents,
    CAST(round(coalesce(l.fx_rate, 1) * 1000000) AS HUGEINT) AS rate_micro
  FROM norm n LEFT JOIN fx_latest l ON n.currency = l.fx_currency
),
scored AS (
  SELECT *,
    CAST(CAST(CASE WHEN rate_micro <> 0 THEN sign(amount_cents) * ((2 * abs(amount_cents) * 1000000 + rate_micro) // (2 * rate_micro)) END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount_usd_fx_adjusted,
    CASE WHEN amount_usd IS NULL THEN NULL WHEN amount_usd < 1000 THEN 'micro' WHEN amount_usd < 10000 THEN 'small'
         WHEN amount_usd < 100000 THEN 'medium' ELSE 'large' END AS amount_band
  FROM enriched
),
silver AS (
  SELECT transaction_id, customer_id, product_id, product_category, transaction_date, transaction_ts,
    CAST(year(transaction_date) AS INTEGER) AS txn_year, CAST(month(transaction_date) AS INTEGER) AS txn_month,
    CAST(day(transaction_date) AS INTEGER) AS txn_day, CAST(hour(transaction_ts) AS INTEGER) AS txn_hour,
    amount, currency, amount_usd, fee_charged, net_amount_usd, channel, status_clean, country, risk_flag,
    is_international, fx_rate, amount_usd_fx_adjusted, amount_band,
    (5 * risk_flag + CASE WHEN amount_band = 'large' THEN 4 ELSE 0 END) / 10.0 AS anomaly_score,
    CASE WHEN status_clean = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed,
    CASE WHEN status_clean = 'FAILED' THEN 1 ELSE 0 END AS is_failed,
    CASE WHEN risk_flag = 1 OR amount_usd > 100000 THEN 1 ELSE 0 END AS is_suspicious,
    batch_date, TIMESTAMP '2025-01-01 00:00:00' AS silver_processed_ts
  FROM scored
  WHERE transaction_id IS NOT NULL AND NOT coalesce(amount_usd < 0, false)
)

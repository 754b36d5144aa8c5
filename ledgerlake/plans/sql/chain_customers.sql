-- Customer extracts -> cleaned, masked, hashed -> one row per key and extract -> type-2 versions.
cust_rows AS (
  SELECT customer_id, snapshot_date, full_name, country_code, city, updated_at AT TIME ZONE 'UTC' AS updated_at,
    CASE WHEN strpos(email, '@') > 0 THEN substr(split_part(email, '@', 1), 1, 1) || '***@' || substr(substr(email, strpos(email, '@') + 1), 1, 1) || '***.com' END AS email_masked,
    CASE WHEN phone IS NULL THEN NULL WHEN length(phone) <= 4 THEN '****' || phone ELSE '****' || right(phone, 4) END AS phone_masked,
    sha256(CASE WHEN date_of_birth IS NULL THEN customer_id ELSE date_of_birth || '|' || customer_id END) AS dob_token,
    trim(segment) AS segment, trim(risk_rating) AS risk_rating, trim(kyc_status) AS kyc_status, trim(country) AS country,
    CASE WHEN regexp_full_match(credit_score, '-?[0-9]+') THEN TRY_CAST(credit_score AS INTEGER) END AS credit_score,
    CASE WHEN regexp_full_match(annual_income_usd, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(annual_income_usd AS DECIMAL(18,2)) END AS annual_income_usd,
    CASE WHEN lower(is_active) IN ('1', 'true') THEN 1 WHEN lower(is_active) IN ('0', 'false') THEN 0 END AS is_active
  FROM customer_snapshots
),
cust_hashed AS (
  SELECT *, sha256(coalesce(segment, '\N') || '|' || coalesce(risk_rating, '\N') || '|' || coalesce(kyc_status, '\N') || '|' ||
    coalesce(CAST(credit_score AS VARCHAR), '\N') || '|' || coalesce(CAST(annual_income_usd AS VARCHAR), '\N') || '|' ||
    coalesce(CAST(is_active AS VARCHAR), '\N')) AS change_hash
  FROM cust_rows
),
cust_reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date
      ORDER BY updated_at DESC NULLS LAST, change_hash DESC, full_name DESC NULLS LAST, email_masked DESC NULLS LAST,
        phone_masked DESC NULLS LAST, dob_token DESC NULLS LAST, country DESC NULLS LAST, country_code DESC NULLS LAST,
        city DESC NULLS LAST, segment DESC NULLS LAST, risk_rating DESC NULLS LAST, kyc_status DESC NULLS LAST,
        credit_score DESC NULLS LAST, annual_income_usd DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM cust_hashed) WHERE rn = 1
),
cust_starts AS (
  SELECT * FROM (
    SELECT *, lag(change_hash) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS prev_hash FROM cust_reduced)
  WHERE prev_hash IS NULL OR prev_hash <> change_hash
),
dim AS (
  SELECT customer_id,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS INTEGER) AS scd_version,
    full_name, email_masked, phone_masked, dob_token, country, country_code, city, segment, risk_rating, kyc_status,
    credit_score, annual_income_usd, is_active, updated_at, change_hash,
    snapshot_date AS effective_start_date,
    coalesce(lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date), DATE '9999-12-31') AS effective_end_date,
    CASE WHEN lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) IS NULL THEN 1 ELSE 0 END AS is_current
  FROM cust_starts
),
products_dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, product_name, category, sub_category,
      CASE WHEN regexp_full_match(min_transaction_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(min_transaction_amount AS DECIMAL(18,2)) END AS min_transaction_amount,
      CASE WHEN regexp_full_match(max_transaction_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(max_transaction_amount AS DECIMAL(18,2)) END AS max_transaction_amount,
      CASE WHEN regexp_full_match(fee_percentage, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fee_percentage AS DECIMAL(9,4)) END AS fee_percentage,
      risk_level,
      CASE WHEN regexp_full_match(is_active, '-?[0-9]+') THEN TRY_CAST(is_active AS INTEGER) END AS is_active,
      CASE WHEN regexp_full_match(launched_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(launched_date AS DATE) END AS launched_date,
      ingestion_ts AT TIME ZONE 'UTC' AS ingestion_ts,
      row_number() OVER (PARTITION BY product_id ORDER BY ingestion_ts DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM bank_products) WHERE rn = 1
)

-- with: transactions
, records AS (
  SELECT customer_id, snapshot_date, updated_at, trim(kyc_status) AS kyc_status,
    CASE WHEN regexp_full_match(kyc_expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(kyc_expiry_date AS DATE) END AS kyc_expiry_date
  FROM customer_snapshots WHERE snapshot_date <= DATE '2024-07-01'
),
latest AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST, kyc_expiry_date DESC NULLS LAST, kyc_status DESC NULLS LAST) = 1
)
SELECT l.customer_id, l.kyc_expiry_date, CAST(l.kyc_expiry_date - DATE '2024-07-01' AS INTEGER) AS days_to_expiry, l.kyc_status,
  count(s.transaction_id) FILTER (WHERE s.transaction_date > DATE '2024-07-01' - 90) AS recent_txns,
  coalesce(sum(s.amount_usd) FILTER (WHERE s.transaction_date > DATE '2024-07-01' - 90), 0) AS recent_volume_usd,
  max(s.transaction_date) AS last_txn_date
FROM latest l LEFT JOIN silver s ON s.customer_id = l.customer_id AND s.transaction_date <= DATE '2024-07-01'
WHERE l.kyc_expiry_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-01' + 90
GROUP BY ALL

SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at), DATE '2024-07-01' AS batch_date, TIMESTAMP '2025-01-01 00:00:00' AS ingestion_ts, 'full' AS load_type
FROM customer_snapshots WHERE snapshot_date = DATE '2024-07-01'

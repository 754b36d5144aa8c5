SELECT c.* REPLACE (c.created_at AT TIME ZONE 'UTC' AS created_at, c.updated_at AT TIME ZONE 'UTC' AS updated_at), DATE '2024-07-01' AS batch_date, TIMESTAMP '2025-01-01 00:00:00' AS ingestion_ts, 'incremental' AS load_type
FROM customer_snapshots c
WHERE c.snapshot_date = DATE '2024-07-01'
  AND c.updated_at > (SELECT coalesce(max(last_watermark), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM load_watermarks
                      WHERE source_table = 'dbo.customers' AND is_active = 1)
  AND c.updated_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'

SELECT source_table, last_watermark AT TIME ZONE 'UTC' AS last_watermark, is_active, run_id, rows_copied,
  updated_ts AT TIME ZONE 'UTC' AS updated_ts FROM load_watermarks
UNION ALL
SELECT 'dbo.customers', TIMESTAMP '2024-07-01 00:00:00', 1, 'incremental-2024-07-01',
  (SELECT count(*) FROM customer_snapshots c
   WHERE c.snapshot_date = DATE '2024-07-01'
     AND c.updated_at > (SELECT coalesce(max(last_watermark), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM load_watermarks
                         WHERE source_table = 'dbo.customers' AND is_active = 1)
     AND c.updated_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
  TIMESTAMP '2025-01-01 00:00:00'

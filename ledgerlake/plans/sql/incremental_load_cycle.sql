WITH runs AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshot_date) AS INTEGER) AS run_no, snapshot_date AS extract_date,
    coalesce(CAST(lag(snapshot_date) OVER (ORDER BY snapshot_date) AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00') AS low_watermark,
    CAST(snapshot_date AS TIMESTAMP) AS high_watermark
  FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)
)
SELECT r.*, (SELECT count(*) FROM customer_snapshots s WHERE s.snapshot_date = r.extract_date
    AND s.updated_at AT TIME ZONE 'UTC' > r.low_watermark AND s.updated_at AT TIME ZONE 'UTC' <= r.high_watermark) AS rows_copied
FROM runs r

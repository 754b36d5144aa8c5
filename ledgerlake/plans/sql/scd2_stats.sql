-- with: customers
SELECT d.snapshot_date,
  (SELECT count(*) FROM dim WHERE effective_start_date = d.snapshot_date AND scd_version = 1) AS new_keys,
  (SELECT count(*) FROM dim WHERE effective_start_date = d.snapshot_date AND scd_version > 1) AS changed_keys,
  (SELECT count(*) FROM dim WHERE effective_start_date <= d.snapshot_date) AS total_rows,
  (SELECT count(DISTINCT customer_id) FROM customer_snapshots WHERE snapshot_date <= d.snapshot_date) AS current_rows
FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots) d

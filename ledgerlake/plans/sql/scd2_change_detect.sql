-- with: customers
, before_starts AS (
  SELECT * FROM (
    SELECT *, lag(change_hash) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS prev_hash
    FROM cust_reduced WHERE snapshot_date < DATE '2024-07-01')
  WHERE prev_hash IS NULL OR prev_hash <> change_hash
),
current_version AS (
  SELECT customer_id, change_hash, CAST(count(*) OVER (PARTITION BY customer_id) AS INTEGER) AS version,
    row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS rn
  FROM before_starts
)
SELECT i.customer_id,
  CASE WHEN c.customer_id IS NULL THEN 'new' WHEN c.change_hash <> i.change_hash THEN 'changed' ELSE 'unchanged' END AS change_type,
  c.version AS current_version,
  CASE WHEN c.customer_id IS NULL THEN 1 WHEN c.change_hash <> i.change_hash THEN c.version + 1 END AS new_version
FROM (SELECT * FROM cust_reduced WHERE snapshot_date = DATE '2024-07-01') i
LEFT JOIN (SELECT * FROM current_version WHERE rn = 1) c ON c.customer_id = i.customer_id

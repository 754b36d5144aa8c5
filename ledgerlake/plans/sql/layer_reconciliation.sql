-- with: transactions, customers, fact
, negative AS (SELECT * FROM typed WHERE amount_usd < 0),
counts AS (
  SELECT d.load_date, count(*) AS landed_rows,
    (SELECT count(*) FROM bronze WHERE batch_date = d.load_date) AS bronze_rows,
    (SELECT count(*) FROM dedup WHERE batch_date = d.load_date) AS kept_rows,
    (SELECT count(*) FROM negative WHERE batch_date = d.load_date) AS negative_rows,
    (SELECT count(*) FROM silver WHERE status_clean = 'UNKNOWN' AND batch_date = d.load_date) AS unknown_status_rows,
    (SELECT count(*) FROM fact WHERE batch_date = d.load_date) AS fact_rows
  FROM bank_transactions d GROUP BY d.load_date
)
SELECT load_date, landed_rows, landed_rows - bronze_rows AS rejected_rows, bronze_rows - kept_rows AS duplicate_rows,
  negative_rows, unknown_status_rows, fact_rows,
  kept_rows - negative_rows - unknown_status_rows - fact_rows AS difference
FROM counts

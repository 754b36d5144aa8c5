-- with: transactions
SELECT count(*) AS rows_before, count(DISTINCT transaction_id) AS rows_after,
  count(*) - count(DISTINCT transaction_id) AS duplicates_removed,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE ((20000 * (count(*) - count(DISTINCT transaction_id)) + count(*)) // (2 * count(*))) / 100.0 END AS duplicate_pct
FROM bronze

-- with: transactions
SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
  count(*) FILTER (WHERE amount_usd < 0) AS negative_amounts,
  count(*) FILTER (WHERE transaction_id IS NULL) = 0 AND count(*) FILTER (WHERE amount_usd < 0) = 0 AS passed
FROM typed

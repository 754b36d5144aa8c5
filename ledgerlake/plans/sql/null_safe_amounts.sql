-- with: transactions
SELECT transaction_id, coalesce(amount, 0.00)::DECIMAL(18,2) AS amount, coalesce(amount_usd, 0.00)::DECIMAL(18,2) AS amount_usd,
  coalesce(fee_charged, 0.00)::DECIMAL(18,2) AS fee_charged, coalesce(net_amount_usd, 0.00)::DECIMAL(18,2) AS net_amount_usd
FROM typed

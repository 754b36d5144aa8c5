-- with: transactions
SELECT transaction_id, currency, fx_currency, fx_rate, amount_usd_fx_adjusted FROM scored

-- with: transactions
SELECT fx_currency, rate_date, fx_rate FROM fx_latest

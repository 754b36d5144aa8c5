-- with: transactions
SELECT * FROM silver

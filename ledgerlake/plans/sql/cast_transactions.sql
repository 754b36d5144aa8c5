-- with: transactions
SELECT * FROM typed

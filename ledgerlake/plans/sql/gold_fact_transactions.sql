-- with: transactions, customers, fact
SELECT * FROM fact

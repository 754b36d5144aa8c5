-- with: customers
SELECT * FROM dim

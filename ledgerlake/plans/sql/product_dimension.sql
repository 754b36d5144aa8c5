-- with: customers
SELECT * FROM products_dim

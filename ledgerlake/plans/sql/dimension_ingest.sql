SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_snapshots) AS rows_written
UNION ALL SELECT 'products', (SELECT count(*) FROM bank_products)
UNION ALL SELECT 'fx_rates', (SELECT count(*) FROM fx_rates)

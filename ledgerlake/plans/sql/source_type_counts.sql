-- with: transactions, events
SELECT 'batch' AS source_type, (SELECT count(*) FROM silver) AS row_count
UNION ALL SELECT 'streaming', (SELECT count(*) FROM txn_events)

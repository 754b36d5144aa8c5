-- with: transactions, customers, fact, flow_counts
SELECT step AS table_name, rows_written AS row_count FROM flow_counts

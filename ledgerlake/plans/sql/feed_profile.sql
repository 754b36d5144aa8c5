SELECT (SELECT count(*) FROM txn_events) AS events,
  (SELECT count(*) FROM txn_events WHERE risk_flag = 1) AS flagged_events,
  (SELECT count(*) FROM txn_events WHERE lower(trim(status)) = 'failed') AS failed_events,
  (SELECT count(DISTINCT product_id) FROM bank_products) AS product_count,
  (SELECT count(DISTINCT category) FROM bank_products) AS category_count

-- with: transactions, events
, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month
  FROM (SELECT customer_id, transaction_date AS day FROM silver
        UNION ALL SELECT customer_id, CAST(event_time AS DATE) FROM stream_silver)
  WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
first_seen AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id),
marked AS (
  SELECT a.month, a.month = f.first_month AS is_new, p.customer_id IS NOT NULL AS was_active
  FROM active a JOIN first_seen f USING (customer_id)
  LEFT JOIN active p ON p.customer_id = a.customer_id AND p.month = a.month - INTERVAL 1 MONTH
)
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE is_new) AS new_customers,
  count(*) FILTER (WHERE was_active) AS retained_customers,
  count(*) FILTER (WHERE NOT is_new AND NOT was_active) AS returning_customers,
  (SELECT count(*) FROM active b WHERE b.month = marked.month - INTERVAL 1 MONTH) - count(*) FILTER (WHERE was_active) AS lapsed_customers
FROM marked GROUP BY month

-- with: customers
, steps AS (
  SELECT * FROM (SELECT snapshot_date AS from_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)) WHERE to_date IS NOT NULL
),
moves AS (
  SELECT s.from_date, s.to_date, a.risk_rating AS from_rating, b.risk_rating AS to_rating, count(*) AS customers
  FROM steps s
  JOIN dim a ON a.effective_start_date <= s.from_date AND s.from_date < a.effective_end_date
  JOIN dim b ON b.customer_id = a.customer_id AND b.effective_start_date <= s.to_date AND s.to_date < b.effective_end_date
  GROUP BY ALL
)
SELECT * EXCLUDE (t), CAST((20000 * customers + t) // (2 * t) AS DOUBLE) / 100 AS share_pct
FROM (SELECT *, CAST(sum(customers) OVER (PARTITION BY from_date, from_rating) AS BIGINT) AS t FROM moves)

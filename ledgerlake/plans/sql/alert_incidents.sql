-- with: events, customers
, timed AS (
  SELECT *, lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS earlier
  FROM stream_scored WHERE is_suspicious = 1 AND customer_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN earlier IS NULL OR event_time - earlier > INTERVAL 168 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_id ORDER BY event_time) AS incident_no
  FROM timed
),
incidents AS (
  SELECT customer_id, CAST(incident_no AS INTEGER) AS incident_no, min(event_time) AS first_alert_time,
    max(event_time) AS last_alert_time, count(DISTINCT event_id) AS alert_count, max(amount_usd) AS max_amount_usd,
    CASE WHEN bool_or(alert_severity = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(alert_severity = 'HIGH') THEN 'HIGH' ELSE 'MEDIUM' END AS top_severity
  FROM numbered GROUP BY ALL
)
SELECT i.*, coalesce(d.segment, 'Unknown') AS customer_segment, coalesce(d.risk_rating, 'Unknown') AS customer_risk_rating
FROM incidents i LEFT JOIN (SELECT * FROM dim WHERE is_current = 1) d ON i.customer_id = d.customer_id

-- The event feed enriched as the silver stream table.
stream_silver AS (
  SELECT event_id, customer_id, product_id, amount_usd, upper(trim(currency)) AS currency, channel,
    CASE WHEN upper(status) IN ('COMPLETED', 'FAILED', 'PENDING') THEN upper(status) ELSE 'UNKNOWN' END AS status_clean,
    5 * coalesce(risk_flag, 0) + CASE WHEN amount_usd > 50000 THEN 4 ELSE 0 END + CASE WHEN is_international = 1 THEN 1 ELSE 0 END AS tenths,
    CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(event_ts AS TIMESTAMP)
         WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z') THEN TRY_CAST(replace(event_ts, 'Z', '') AS TIMESTAMP) END AS event_time
  FROM txn_events
),
stream_scored AS (
  SELECT *, tenths / 10.0 AS anomaly_score, CASE WHEN tenths >= 5 THEN 1 ELSE 0 END AS is_suspicious,
    CASE WHEN amount_usd > 70000 THEN 'CRITICAL' WHEN amount_usd > 50000 THEN 'HIGH' WHEN tenths >= 5 THEN 'MEDIUM' ELSE 'LOW' END AS alert_severity,
    CASE WHEN status_clean = 'COMPLETED' THEN 1 ELSE 0 END AS is_completed,
    CASE WHEN status_clean = 'FAILED' THEN 1 ELSE 0 END AS is_failed
  FROM stream_silver
)

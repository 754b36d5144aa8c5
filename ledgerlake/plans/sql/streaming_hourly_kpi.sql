-- with: events
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
  currency, channel, alert_severity, count(*) AS total_events, sum(amount_usd) AS total_volume_usd, avg(amount_usd) AS avg_amount_usd,
  CAST(sum(is_suspicious) AS BIGINT) AS suspicious_count, CAST(sum(is_completed) AS BIGINT) AS completed_count,
  CAST(sum(is_failed) AS BIGINT) AS failed_count,
  ((20000 * sum(is_completed) + count(*)) // (2 * count(*))) / 100.0 AS success_rate,
  ((20000 * sum(is_suspicious) + count(*)) // (2 * count(*))) / 100.0 AS flag_rate
FROM stream_scored WHERE event_time IS NOT NULL GROUP BY ALL

WITH timed AS (
  SELECT batch_num,
    CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(event_ts AS TIMESTAMP)
         WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z') THEN TRY_CAST(replace(event_ts, 'Z', '') AS TIMESTAMP) END AS event_time
  FROM txn_events
),
files AS (SELECT batch_num, max(event_time) AS file_max FROM timed GROUP BY 1),
seen AS (SELECT batch_num, max(file_max) OVER (ORDER BY batch_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM files)
SELECT t.batch_num, count(*) AS events, count(*) FILTER (WHERE t.event_time IS NULL) AS unparsable,
  count(*) FILTER (WHERE t.event_time < s.seen) AS late_events,
  CAST(max(CASE WHEN t.event_time < s.seen THEN floor(epoch_us(s.seen) - epoch_us(t.event_time)) // 1000000 END) AS BIGINT) AS max_delay_seconds
FROM timed t JOIN seen s USING (batch_num) GROUP BY t.batch_num

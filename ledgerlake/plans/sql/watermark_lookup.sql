SELECT s.source_name, s.source_table_or_file AS source_table,
  coalesce(m.mark, TIMESTAMP '1900-01-01 00:00:00') AS last_watermark
FROM ingest_sources s
LEFT JOIN (SELECT source_table, max(last_watermark AT TIME ZONE 'UTC') AS mark FROM load_watermarks
           WHERE is_active = 1 AND last_watermark IS NOT NULL GROUP BY 1) m ON m.source_table = s.source_table_or_file
WHERE s.watermark_column IS NOT NULL

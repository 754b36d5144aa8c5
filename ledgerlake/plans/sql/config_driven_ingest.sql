SELECT source_name, reader,
  CASE WHEN status = 'skipped' THEN NULL
       WHEN reader = 'sql' AND lower(regexp_replace(load_type, '\s', '', 'g')) = 'incremental' AND watermark_column IS NOT NULL THEN 'incremental'
       ELSE 'full' END AS load_mode,
  status
FROM (
  SELECT *, CASE WHEN reader = 'none' OR coalesce(is_active, 1) = 0 THEN 'skipped' ELSE 'run' END AS status FROM (
    SELECT *, CASE WHEN lower(regexp_replace(source_type, '\s', '', 'g')) IN ('sqlserver', 'jdbc') THEN 'sql'
                   WHEN lower(regexp_replace(source_type, '\s', '', 'g')) IN ('blob_csv', 'csv') THEN 'file' ELSE 'none' END AS reader
    FROM ingest_sources))

SELECT source_path, modified_at, content, strlen(content) AS size_bytes, to_base64(unhex(md5(content))) AS content_md5,
    nullif(regexp_extract(source_path, '(?:^|/)(payment|provider)[^/]*\.csv$', 1), '') || 's' AS file_type,
    source_path IN (SELECT source_path FROM ingestion_log WHERE status = 'SUCCESS') AS was_loaded
FROM export_files

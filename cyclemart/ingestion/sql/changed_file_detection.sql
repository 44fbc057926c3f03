-- uses: described_exports
WITH ingested AS (SELECT * FROM ingestion_log WHERE status IN ('UPLOADED', 'SUCCESS'))
SELECT source_path, size_bytes, content_md5,
    CASE
        WHEN EXISTS (FROM ingested l WHERE l.source_path = e.source_path AND gcs_md5 = content_md5) THEN 'UNCHANGED'
        WHEN EXISTS (FROM ingested l WHERE l.source_path = e.source_path) THEN 'CHANGED'
        WHEN size_bytes > 0 AND EXISTS (FROM ingested WHERE gcs_md5 = content_md5) THEN 'COPY'
        ELSE 'NEW'
    END AS verdict
FROM described_exports e WHERE file_type IS NOT NULL

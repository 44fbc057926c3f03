-- uses: described_exports, ingestion_log_current
SELECT source_path, file_type, size_bytes, status AS last_status, coalesce(attempts_count, 0) AS attempts_count,
    (modified_at::DATE + INTERVAL 1 MONTH)::DATE AS expires_on
FROM described_exports LEFT JOIN ingestion_log_current USING (source_path)
WHERE file_type IS NOT NULL AND NOT was_loaded

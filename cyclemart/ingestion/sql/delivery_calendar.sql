SELECT file_type, file_date,
    count(DISTINCT source_path) AS files_count,
    count(DISTINCT source_path) FILTER (status = 'SUCCESS') AS loaded_count,
    count(DISTINCT source_path) FILTER (status = 'SUCCESS' AND gcs_size_bytes = 0) AS empty_count,
    CASE WHEN files_count = 0 THEN 'MISSING' WHEN files_count = loaded_count THEN 'COMPLETE' ELSE 'INCOMPLETE' END AS verdict
FROM (
    SELECT unnest(['payments', 'providers']) AS file_type, day::DATE AS file_date
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days (day)
)
LEFT JOIN ingestion_log USING (file_type, file_date)
GROUP BY file_type, file_date

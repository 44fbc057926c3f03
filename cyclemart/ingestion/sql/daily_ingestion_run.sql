-- uses: delivery_outcomes
SELECT e.source_path, e.file_type,
    CASE WHEN e.file_type IS NULL THEN 'IGNORED' WHEN was_loaded THEN 'SKIPPED' ELSE o.status END AS status,
    coalesce(rows_loaded, 0) AS rows_loaded,
    coalesce(rows_rejected, 0) AS rows_rejected
FROM described_exports e LEFT JOIN delivery_outcomes o ON o.source_path = e.source_path AND NOT was_loaded

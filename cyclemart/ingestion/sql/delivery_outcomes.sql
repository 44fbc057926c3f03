-- uses: delivered_lines
SELECT source_path, file_type,
    CASE WHEN has_header THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    count(*) FILTER (has_header AND is_accepted) AS rows_loaded,
    count(*) FILTER (has_header AND NOT is_accepted) AS rows_rejected
FROM delivered_lines GROUP BY ALL

SELECT DISTINCT ON (source_path) source_path,
    count(DISTINCT started_at) OVER file AS attempts_count,
    min(started_at) OVER file AS first_started_at,
    status, started_at, finished_at, error_message,
    bool_or(status = 'SUCCESS') OVER file AS ever_loaded
FROM ingestion_log
WINDOW file AS (PARTITION BY source_path)
ORDER BY started_at DESC, finished_at DESC, status DESC, error_message DESC

SELECT DISTINCT ON (call_id) crm_provider_id, started_at::DATE AS day,
    CASE WHEN duration_sec >= 0 THEN duration_sec END AS seconds,
    upper(trim(COLUMNS('direction|script_name|outcome'), ' ')),
    [lower(trim(tag, ' ')) FOR tag IN tags] AS tags
FROM call_center_calls WHERE crm_provider_id IS NOT NULL AND started_at IS NOT NULL

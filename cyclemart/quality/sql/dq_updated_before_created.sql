-- uses: readable_times
SELECT table_name, record_id, created.instant AS created_at, updated.instant AS updated_at, gcs_uri
FROM (
    SELECT 'payments_raw' AS table_name, payment_id AS record_id, created_at, updated_at, gcs_uri FROM payments_raw
    UNION ALL
    SELECT 'providers_raw', provider_id, created_at, updated_at, gcs_uri FROM providers_raw
) r
JOIN readable_times created ON created.raw = r.created_at
JOIN readable_times updated ON updated.raw = r.updated_at
WHERE updated.instant < created.instant

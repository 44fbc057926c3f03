SELECT f.gcs_uri,
    coalesce(p.rows, 0) AS payment_rows,
    coalesce(r.rows, 0) AS provider_rows,
    coalesce(l.loads, 0) AS loads_count,
    CASE
        WHEN loads_count = 0 THEN 'UNLOGGED'
        WHEN loads_count > 1 THEN 'RELOADED'
        WHEN payment_rows = 0 AND provider_rows = 0 THEN 'NO_ROWS'
        ELSE 'OK'
    END AS verdict
FROM (
    SELECT gcs_uri FROM payments_raw
    UNION SELECT gcs_uri FROM providers_raw
    UNION SELECT gcs_uri FROM ingestion_log WHERE status = 'SUCCESS' AND gcs_uri IS NOT NULL
) f
LEFT JOIN (SELECT gcs_uri, count(*) AS rows FROM payments_raw GROUP BY ALL) p ON p.gcs_uri IS NOT DISTINCT FROM f.gcs_uri
LEFT JOIN (SELECT gcs_uri, count(*) AS rows FROM providers_raw GROUP BY ALL) r ON r.gcs_uri IS NOT DISTINCT FROM f.gcs_uri
LEFT JOIN (
    SELECT gcs_uri, count(DISTINCT started_at) AS loads FROM ingestion_log WHERE status = 'SUCCESS' GROUP BY ALL
) l ON l.gcs_uri = f.gcs_uri

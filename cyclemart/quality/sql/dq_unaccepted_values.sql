SELECT column_name, bad_value, count(*) AS rows_count, count(DISTINCT gcs_uri) AS files_count
FROM (
    SELECT 'payer_type' AS column_name, payer_type AS bad_value, gcs_uri FROM payments_raw
    WHERE payer_type NOT IN ('PATIENT', 'INSURANCE', 'OTHER')
    UNION ALL
    SELECT 'payment_method', payment_method, gcs_uri FROM payments_raw
    WHERE payment_method NOT IN ('CARD', 'ACH', 'CHECK', 'CASH', 'PORTAL')
    UNION ALL
    SELECT 'status', status, gcs_uri FROM payments_raw
    WHERE status NOT IN ('CAPTURED', 'PENDING', 'REFUNDED', 'VOIDED')
)
GROUP BY ALL

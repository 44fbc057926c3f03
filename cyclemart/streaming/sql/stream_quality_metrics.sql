-- uses: payment_differences
SELECT gcs_uri,
    count(*) AS rows_count,
    count(*) FILTER (is_missing) AS missing_value_rows,
    count(*) FILTER (is_unaccepted) AS unaccepted_rows,
    count(*) FILTER (total_difference <> 0) AS total_mismatch_rows,
    count(*) FILTER (profit_difference <> 0) AS profit_mismatch_rows,
    count(*) FILTER (updated_at < created_at) AS backdated_rows,
    count(*) FILTER (
        is_missing OR is_unaccepted OR total_difference <> 0 OR profit_difference <> 0 OR updated_at < created_at
    ) AS failed_rows
FROM (
    SELECT *,
        list_count([
            payment_id, order_id, raw.created_at, raw.updated_at, raw.payment_date, raw.total_amount, raw.profit_amount,
            payer_type, provider_id, status, raw.is_refund
        ]) < 11 AS is_missing,
        payer_type NOT IN ('PATIENT', 'INSURANCE', 'OTHER')
            OR payment_method NOT IN ('CARD', 'ACH', 'CHECK', 'CASH', 'PORTAL')
            OR status NOT IN ('CAPTURED', 'PENDING', 'REFUNDED', 'VOIDED') AS is_unaccepted
    FROM payment_differences
)
GROUP BY gcs_uri

-- uses: readable_times, readable_amounts
-- Every raw payment row, as the struct "raw", beside its typed values.
SELECT p AS raw, payment_id, order_id, provider_id,
    (SELECT instant FROM readable_times t WHERE t.raw = p.created_at) AS created_at,
    (SELECT instant FROM readable_times t WHERE t.raw = p.updated_at) AS updated_at,
    (SELECT instant FROM readable_times t WHERE t.raw = p.payment_date) AS payment_date,
    (SELECT instant FROM readable_times t WHERE t.raw = p.posting_date) AS posting_date,
    (SELECT amount FROM readable_amounts a WHERE a.raw = p.copay_amount) AS copay_amount,
    (SELECT amount FROM readable_amounts a WHERE a.raw = p.insurance_amount) AS insurance_amount,
    (SELECT amount FROM readable_amounts a WHERE a.raw = p.total_amount) AS total_amount,
    (SELECT amount FROM readable_amounts a WHERE a.raw = p.cost_amount) AS cost_amount,
    (SELECT amount FROM readable_amounts a WHERE a.raw = p.profit_amount) AS profit_amount,
    payer_type, payment_method, status,
    CASE
        WHEN regexp_full_match(p.is_refund, 'true|t|1|yes|y', 'i') THEN true
        WHEN regexp_full_match(p.is_refund, 'false|f|0|no|n', 'i') OR p.is_refund IS NULL THEN false
    END AS is_refund,
    gcs_uri, payer_id
FROM payments_raw p

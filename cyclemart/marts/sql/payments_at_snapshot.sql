-- uses: payment_versions
SELECT payment_id, order_id, provider_id, payment_date AS payment_datetime, payment_date::DATE AS payment_date,
    posting_date, COLUMNS('_amount$'), payer_type, payment_method, status, is_refund
FROM (SELECT DISTINCT ON (payment_id) * FROM payment_versions WHERE ldts < DATE '2025-09-01' ORDER BY ldts DESC)
WHERE provider_id IS NOT NULL AND payment_date < DATE '2025-09-01'

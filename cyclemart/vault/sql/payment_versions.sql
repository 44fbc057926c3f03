-- uses: stg_payments
-- The staged payments that have a key, without blank ids.
SELECT * REPLACE (
        CASE WHEN regexp_matches(order_id, '[^\pZ\t-\r\x85]') THEN order_id END AS order_id,
        CASE WHEN regexp_matches(provider_id, '[^\pZ\t-\r\x85]') THEN provider_id END AS provider_id,
        CASE WHEN regexp_matches(payer_id, '[^\pZ\t-\r\x85]') THEN payer_id END AS payer_id
    ),
    updated_at AS ldts,
    'pharmacy/payments' AS rsrc
FROM stg_payments
WHERE regexp_matches(payment_id, '[^\pZ\t-\r\x85]') AND updated_at IS NOT NULL

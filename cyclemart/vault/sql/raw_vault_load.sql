-- uses: delivered_payments
WITH targets AS (
    SELECT DISTINCT ON (run, payment_id, updated_at) *
    FROM delivered_payments
    JOIN (VALUES (1, DATE '2025-01-01'), (2, DATE '2025-07-01'), (3, NULL)) runs (run, cut) ON delivery_date < cut OR run = 3
    WHERE regexp_matches(payment_id, '[^\pZ\t-\r\x85]') AND updated_at IS NOT NULL
    ORDER BY created_at DESC, gcs_uri, order_id, provider_id, payment_date, posting_date,
        copay_amount, insurance_amount, total_amount, cost_amount, profit_amount,
        payer_type, payment_method, status, is_refund, payer_id
),
keys AS (
    SELECT model, key, min(run) AS first_run
    FROM (
        SELECT run,
            unnest(['hub_payment', 'hub_order', 'link_payment_order', 'link_payment_provider']) AS model,
            unnest([[payment_id], [order_id], [payment_id, order_id], [payment_id, provider_id]]) AS key
        FROM targets
    )
    WHERE regexp_matches(key[-1], '[^\pZ\t-\r\x85]')
    GROUP BY ALL
),
changes AS (
    SELECT run, model
    FROM (
        SELECT run, payment_id, updated_at,
            unnest(['sat_payment_financials', 'sat_payment_context', 'sat_payment_technical']) AS model,
            unnest([
                [copay_amount, insurance_amount, total_amount, cost_amount, profit_amount]::VARCHAR,
                json_array(payment_date, posting_date, status, payment_method, payer_type, is_refund)::VARCHAR,
                json_array(created_at, gcs_uri)::VARCHAR
            ]) AS payload
        FROM targets
    )
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY run, model, payment_id ORDER BY updated_at)
)
SELECT run, model,
    (SELECT count(*) FROM keys k WHERE k.model = r.model AND k.first_run <= r.run)
    + (SELECT count(*) FROM changes c WHERE c.model = r.model AND c.run = r.run) AS row_count
FROM (
    SELECT run, unnest([
        'hub_payment', 'hub_order', 'link_payment_order', 'link_payment_provider',
        'sat_payment_financials', 'sat_payment_context', 'sat_payment_technical'
    ]) AS model
    FROM (VALUES (1), (2), (3)) runs (run)
) r

-- uses: fact_payment_events, delivered_payments
WITH early AS (
    SELECT DISTINCT ON (payment_id) * FROM delivered_payments
    WHERE delivery_date < DATE '2025-07-01' AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, created_at DESC, gcs_uri, order_id, provider_id, payment_date, posting_date,
        copay_amount, insurance_amount, total_amount, cost_amount, profit_amount,
        payer_type, payment_method, status, is_refund
),
unchanged AS (
    SELECT payment_id, CASE WHEN regexp_matches(order_id, '[^\pZ\t-\r\x85]') THEN order_id END, hub_provider.provider_id,
        payment_date, payment_date::DATE, posting_date, COLUMNS('_amount$'), payer_type, payment_method, status, is_refund
    FROM early LEFT JOIN hub_provider ON hub_provider.provider_id = early.provider_id
    INTERSECT
    SELECT * FROM fact_payment_events
)
SELECT *,
    CASE
        WHEN payment_id IN (SELECT payment_id FROM unchanged) THEN 'UNCHANGED'
        WHEN payment_id IN (SELECT payment_id FROM early) THEN 'UPDATED'
        ELSE 'INSERTED'
    END AS merge_action
FROM fact_payment_events

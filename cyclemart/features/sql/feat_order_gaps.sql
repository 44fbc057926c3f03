-- uses: payments_at_snapshot
WITH gaps AS (
    SELECT provider_id, min(payment_date) AS order_date,
        DATE '2025-09-01' - min(payment_date) AS age,
        min(payment_date) - lag(min(payment_date)) OVER (PARTITION BY provider_id ORDER BY min(payment_date)) AS gap
    FROM payments_at_snapshot WHERE order_id IS NOT NULL
    GROUP BY provider_id, order_id
)
SELECT provider_id,
    min(age) AS days_since_last_order,
    max(order_date) AS last_order_date,
    floor(avg(gap) + 0.5)::BIGINT AS avg_days_between_orders_lifetime,
    floor(avg(gap) FILTER (age <= 180) + 0.5)::BIGINT AS avg_days_between_orders_180d,
    stddev_samp(gap) FILTER (age <= 180) AS stddev_days_between_orders_180d,
    count(*) FILTER (gap >= 60 AND age <= 365) > 0 AS has_gap_over_60d_without_orders
FROM gaps GROUP BY provider_id

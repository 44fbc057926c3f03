-- uses: payments_at_snapshot
SELECT provider_id,
    coalesce(sum(total_amount) FILTER (is_last), 0) AS revenue_last_3m,
    coalesce(sum(total_amount) FILTER (is_previous), 0) AS revenue_prev_3m,
    count(DISTINCT order_id) FILTER (is_last) AS orders_last_3m,
    count(DISTINCT order_id) FILTER (is_previous) AS orders_prev_3m,
    (revenue_last_3m - revenue_prev_3m)::DOUBLE / nullif(revenue_prev_3m, 0)::DOUBLE AS revenue_trend_3m_vs_prev3m,
    (orders_last_3m - orders_prev_3m) / nullif(orders_prev_3m, 0) AS orders_trend_3m_vs_prev3m
FROM (
    SELECT *,
        payment_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' AS is_last,
        payment_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31' AS is_previous
    FROM payments_at_snapshot
)
GROUP BY provider_id

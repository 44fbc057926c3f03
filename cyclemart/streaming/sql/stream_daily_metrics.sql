-- uses: latest_payment_versions
SELECT provider_id, payment_date::DATE AS payment_date,
    count(*) AS payments_count,
    count(DISTINCT order_id) AS orders_count,
    coalesce(sum(total_amount), 0) AS revenue_total,
    coalesce(sum(cost_amount), 0) AS cost_total,
    coalesce(sum(profit_amount), 0) AS profit_total,
    count(*) FILTER (is_refund) AS refund_count,
    coalesce(sum(total_amount) FILTER (is_refund), 0) AS refund_amount
FROM latest_payment_versions
WHERE provider_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY ALL

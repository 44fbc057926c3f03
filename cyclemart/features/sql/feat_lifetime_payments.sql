-- uses: payments_at_snapshot
-- DuckDB divides decimals as doubles, so the average is taken in whole billionths.
SELECT provider_id,
    count(DISTINCT order_id) AS lifetime_orders_count,
    count(*) AS lifetime_payments_count,
    coalesce(sum(total_amount), 0) AS lifetime_revenue_total,
    coalesce(sum(profit_amount), 0) AS lifetime_profit_total,
    coalesce(sum(total_amount) FILTER (is_refund), 0) AS lifetime_refund_amount,
    count(*) FILTER (is_refund) AS lifetime_refund_count,
    lifetime_profit_total::DOUBLE / nullif(lifetime_revenue_total, 0)::DOUBLE AS lifetime_profit_margin_pct,
    (
        (2 * replace(lifetime_revenue_total::VARCHAR, '.', '')::HUGEINT + sign(lifetime_revenue_total) * lifetime_orders_count)
        // nullif(2 * lifetime_orders_count, 0)
    )::DECIMAL(38, 0) * 0.000000001 AS lifetime_avg_order_value,
    coalesce(sum(copay_amount), 0)::DOUBLE / nullif(lifetime_revenue_total, 0)::DOUBLE AS lifetime_copay_share_pct,
    coalesce(sum(insurance_amount), 0)::DOUBLE / nullif(lifetime_revenue_total, 0)::DOUBLE AS lifetime_insurance_share_pct
FROM payments_at_snapshot GROUP BY provider_id

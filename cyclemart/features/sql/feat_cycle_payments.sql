-- uses: feat_current_cycle, dim_provider, payments_at_snapshot
-- DuckDB divides decimals as doubles, so the averages are taken in whole billionths.
SELECT d.provider_id,
    count(DISTINCT order_id) AS cycle_orders_count,
    count(payment_id) AS cycle_payments_count,
    coalesce(sum(total_amount), 0) AS cycle_revenue_total,
    coalesce(sum(profit_amount), 0) AS cycle_profit_total,
    cycle_profit_total::DOUBLE / nullif(cycle_revenue_total, 0)::DOUBLE AS cycle_profit_margin_pct,
    coalesce(sum(copay_amount), 0) AS cycle_copay_total,
    coalesce(sum(insurance_amount), 0) AS cycle_insurance_total,
    cycle_copay_total::DOUBLE / nullif(cycle_revenue_total, 0)::DOUBLE AS cycle_copay_share_pct,
    cycle_insurance_total::DOUBLE / nullif(cycle_revenue_total, 0)::DOUBLE AS cycle_insurance_share_pct,
    coalesce(sum(total_amount) FILTER (is_refund), 0) AS cycle_refund_amount,
    count(*) FILTER (is_refund) AS cycle_refund_count,
    (
        (2 * replace(cycle_revenue_total::VARCHAR, '.', '')::HUGEINT + sign(cycle_revenue_total) * cycle_orders_count)
        // nullif(2 * cycle_orders_count, 0)
    )::DECIMAL(38, 0) * 0.000000001 AS cycle_avg_order_value,
    (
        (2 * replace(cycle_profit_total::VARCHAR, '.', '')::HUGEINT + sign(cycle_profit_total) * cycle_orders_count)
        // nullif(2 * cycle_orders_count, 0)
    )::DECIMAL(38, 0) * 0.000000001 AS cycle_avg_profit_per_order
FROM feat_current_cycle
JOIN dim_provider d USING (crm_provider_id)
LEFT JOIN payments_at_snapshot p
    ON p.provider_id = d.provider_id AND payment_date >= cycle_start_date AND payment_date < cycle_end_date
GROUP BY d.provider_id

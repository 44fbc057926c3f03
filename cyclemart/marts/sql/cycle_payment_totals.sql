-- uses: subscription_cycles, dim_provider, fact_payment_events
SELECT d.provider_id, cycle_start_date, cycle_end_date, cycle_number, program_id,
    count(payment_id) AS payments_count,
    count(DISTINCT order_id) AS orders_count,
    coalesce(sum(total_amount), 0) AS revenue_total,
    coalesce(sum(cost_amount), 0) AS cost_total,
    coalesce(sum(profit_amount), 0) AS profit_total,
    profit_total::DOUBLE / nullif(revenue_total, 0)::DOUBLE AS profit_margin
FROM subscription_cycles
JOIN dim_provider d USING (crm_provider_id)
LEFT JOIN fact_payment_events f
    ON f.provider_id = d.provider_id AND payment_date >= cycle_start_date AND payment_date < cycle_end_date
GROUP BY d.provider_id, cycle_start_date, cycle_end_date, cycle_number, program_id

-- uses: fact_payment_events, dim_provider, provider_subscription_scd2
SELECT payment_id, provider_id, payment_datetime, total_amount, d.crm_provider_id,
    valid_from, program_id, cycle_start_date, subscription_status
FROM fact_payment_events
LEFT JOIN dim_provider d USING (provider_id)
LEFT JOIN provider_subscription_scd2 s
    ON s.crm_provider_id = d.crm_provider_id AND valid_from <= payment_datetime AND payment_datetime < valid_to

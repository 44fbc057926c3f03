-- uses: subscription_at_close
SELECT crm_provider_id, period_month, snapshot_date, program_id, cycle_start_date, cycle_end_date,
    cycle_length_months, grace_period_days,
    cycle_end_date - snapshot_date AS days_to_cycle_end,
    CASE
        WHEN s.subscription_status IN ('CANCELLED', 'FROZEN') THEN s.subscription_status
        WHEN days_to_cycle_end >= 0 THEN 'ACTIVE'
        ELSE 'EXPIRED'
    END AS subscription_status,
    snapshot_date BETWEEN cycle_end_date AND cycle_end_date + grace_period_days::INT AS is_in_grace_period,
    CASE
        WHEN s.subscription_status = 'CANCELLED' OR snapshot_date > cycle_end_date + grace_period_days::INT THEN 'CHURNED'
        WHEN s.subscription_status = 'FROZEN' OR days_to_cycle_end <= 30 THEN 'AT_RISK'
        ELSE 'ACTIVE'
    END AS churn_label
FROM subscription_at_close s

-- uses: provider_month_status
SELECT crm_provider_id, program_id, cycle_length_months, cycle_start_date, cycle_end_date,
    date_trunc('month', cycle_start_date)::DATE AS cycle_start_month,
    date_trunc('month', cycle_end_date)::DATE AS cycle_end_month,
    grace_period_days,
    cycle_end_date - cycle_start_date AS days_in_cycle,
    snapshot_date - cycle_start_date AS days_since_cycle_start,
    days_to_cycle_end, is_in_grace_period,
    subscription_status AS current_subscription_status,
    CASE WHEN subscription_status = 'FROZEN' THEN snapshot_date - frozen_from_date END AS days_since_freeze
FROM provider_month_status
JOIN (SELECT crm_provider_id, snapshot_date, frozen_from_date FROM subscription_at_close) USING (crm_provider_id, snapshot_date)
WHERE snapshot_date = DATE '2025-09-01'

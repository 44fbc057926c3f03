-- uses: sat_provider_subscription
SELECT crm_provider_id, cycle_start_date, cycle_end_date, program_id, cycle_length_months, grace_period_days,
    subscription_status,
    row_number() OVER by_start AS cycle_number,
    cycle_start_date - lag(cycle_end_date) OVER by_start AS gap_days,
    CASE
        WHEN cycle_number = 1 THEN 'NEW'
        WHEN gap_days <= lag(grace_period_days) OVER by_start THEN 'RENEWAL'
        ELSE 'REACTIVATED'
    END AS start_event
FROM (SELECT DISTINCT ON (crm_provider_id, cycle_start_date) * FROM sat_provider_subscription ORDER BY ldts DESC)
WINDOW by_start AS (PARTITION BY crm_provider_id ORDER BY cycle_start_date)

-- uses: feat_current_cycle, dim_provider, payments_at_snapshot
WITH cycles AS (
    SELECT *,
        row_number() OVER by_start AS number,
        coalesce(cycle_start_date - lag(cycle_end_date) OVER by_start > lag(grace_period_days) OVER by_start, false) AS reactivated
    FROM (
        SELECT DISTINCT ON (crm_provider_id, cycle_start_date) * FROM sat_provider_subscription
        WHERE ldts < DATE '2025-09-01' AND cycle_start_date < DATE '2025-09-01'
        ORDER BY ldts DESC
    )
    WINDOW by_start AS (PARTITION BY crm_provider_id ORDER BY cycle_start_date)
),
overall AS (
    SELECT crm_provider_id, min(cycle_start_date) AS onboard, count(*) AS cycles, count(DISTINCT program_id) AS programs
    FROM cycles GROUP BY ALL
),
current_cycles AS (
    SELECT c.*,
        (SELECT count(*) FROM cycles e WHERE e.crm_provider_id = c.crm_provider_id AND e.number <= c.number AND e.reactivated) AS churns
    FROM cycles c SEMI JOIN feat_current_cycle USING (crm_provider_id, cycle_start_date)
)
SELECT c.crm_provider_id,
    onboard AS provider_onboard_date,
    DATE '2025-09-01' - onboard AS provider_tenure_days,
    c.number AS cycle_number_for_provider,
    churns AS prior_churn_events_count,
    churns > 0 AS has_prior_churn,
    c.number > 1 AS has_previous_cycle,
    p.cycle_length_months AS previous_cycle_length_months,
    CASE WHEN c.number > 1 THEN coalesce((
        SELECT sum(profit_amount) FROM payments_at_snapshot JOIN dim_provider d USING (provider_id)
        WHERE d.crm_provider_id = c.crm_provider_id AND payment_date >= p.cycle_start_date AND payment_date < p.cycle_end_date
    ), 0) END AS previous_cycle_profit_total,
    CASE WHEN c.number > 1 THEN c.reactivated END AS previous_cycle_churned,
    o.cycles AS total_cycles_for_provider,
    programs AS distinct_programs_count,
    programs = 1 AS is_single_program_provider
FROM current_cycles c
JOIN overall o ON o.crm_provider_id = c.crm_provider_id
LEFT JOIN cycles p ON p.crm_provider_id = c.crm_provider_id AND p.number = c.number - 1

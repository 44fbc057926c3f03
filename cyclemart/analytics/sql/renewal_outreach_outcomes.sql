-- uses: subscription_cycles, distinct_activities, distinct_calls
SELECT program_id, had_retention_call, had_meeting, count(*) AS cycles_count,
    count(*) FILTER (next_event = 'RENEWAL') AS renewed_count, renewed_count / cycles_count AS renewal_rate
FROM (
    SELECT *,
        lead(start_event) OVER (PARTITION BY crm_provider_id ORDER BY cycle_start_date) AS next_event,
        EXISTS (
            FROM distinct_calls x
            WHERE x.crm_provider_id = c.crm_provider_id AND cycle_end_date - day BETWEEN 1 AND 30
                AND script_name IN ('RENEWAL', 'RETENTION')
        ) AS had_retention_call,
        EXISTS (
            FROM distinct_activities x
            WHERE x.crm_provider_id = c.crm_provider_id AND cycle_end_date - day BETWEEN 1 AND 30 AND kind = 'MEETING'
        ) AS had_meeting
    FROM subscription_cycles c
)
WHERE DATE '2026-01-01' - cycle_end_date > grace_period_days
GROUP BY program_id, had_retention_call, had_meeting

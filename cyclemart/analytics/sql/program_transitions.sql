-- uses: subscription_cycles
SELECT earlier.program_id AS from_program_id, later.program_id AS to_program_id,
    count(*) AS cycles_count,
    count(*) FILTER (later.start_event = 'RENEWAL') AS renewals_count,
    count(*) FILTER (later.start_event = 'REACTIVATED') AS reactivations_count,
    avg(later.gap_days) AS avg_gap_days,
    cycles_count / sum(cycles_count) OVER (PARTITION BY from_program_id) AS share_of_program
FROM subscription_cycles earlier
JOIN subscription_cycles later
    ON later.crm_provider_id = earlier.crm_provider_id AND later.cycle_number = earlier.cycle_number + 1
GROUP BY from_program_id, to_program_id

-- uses: provider_month_outcomes, dim_provider, payment_versions, distinct_activities, distinct_calls
WITH snapshots AS (
    SELECT day::DATE AS snapshot_date FROM generate_series(DATE '2024-06-01', DATE '2025-09-01', INTERVAL 3 MONTH) days (day)
),
payments AS (
    SELECT provider_id, snapshot_date,
        count(*) FILTER (payment_date >= snapshot_date - 30) AS last_30, count(*) AS last_90, sum(total_amount) AS revenue
    FROM (
        SELECT DISTINCT ON (snapshot_date, payment_id) *
        FROM snapshots JOIN payment_versions ON ldts < snapshot_date ORDER BY ldts DESC
    )
    WHERE payment_date < snapshot_date AND payment_date >= snapshot_date - 90
    GROUP BY ALL
),
activities AS (
    SELECT crm_provider_id, snapshot_date, count(*) AS interactions,
        bool_or(day >= snapshot_date - 30 AND list_contains(tags, 'renewal_failed')) AS has_failed_talk
    FROM snapshots JOIN distinct_activities ON day < snapshot_date AND day >= snapshot_date - 90
    GROUP BY ALL
),
calls AS (
    SELECT crm_provider_id, snapshot_date, count(*) AS issues
    FROM snapshots JOIN distinct_calls ON day < snapshot_date AND day >= snapshot_date - 90
    WHERE list_has_any(tags, ['issue', 'complaint'])
    GROUP BY ALL
)
SELECT provider_id, snapshot_date, cycle_length_months, grace_period_days, days_to_cycle_end,
    subscription_status AS current_subscription_status,
    coalesce(last_30, 0) AS payments_30d_count,
    coalesce(last_90, 0) AS payments_90d_count,
    coalesce(revenue, 0) AS revenue_90d_total,
    coalesce(interactions, 0) AS crm_interactions_90d_count,
    coalesce(has_failed_talk, false) AS has_recent_failed_renewal_conversation,
    coalesce(issues, 0) AS cc_calls_with_issue_tag_90d_count,
    churned_next_3m
FROM provider_month_outcomes
JOIN snapshots USING (snapshot_date)
JOIN dim_provider USING (crm_provider_id)
LEFT JOIN payments USING (provider_id, snapshot_date)
LEFT JOIN activities USING (crm_provider_id, snapshot_date)
LEFT JOIN calls USING (crm_provider_id, snapshot_date)

-- uses: fact_provider_subscription_history
SELECT year(period_month)::INT AS period_year, state, cycle_length_months,
    count(DISTINCT provider_id) AS providers_count,
    count(*) AS records_count,
    coalesce(sum(lost_profit_expected), 0) AS total_lost_profit,
    coalesce(sum(cycle_revenue), 0) AS total_cycle_revenue,
    count(*) FILTER (subscription_event_type = 'NEW') AS new_subscriptions_count,
    count(*) FILTER (subscription_event_type = 'RENEWAL') AS renewals_count,
    count(*) FILTER (subscription_event_type = 'REACTIVATED') AS reactivated_subscriptions_count,
    count(*) FILTER (subscription_status = 'FROZEN') AS frozen_subscriptions_count,
    count(*) FILTER (subscription_event_type = 'UP_FOR_RENEWAL') AS up_for_renewal_count,
    count(*) FILTER (subscription_event_type = 'EXPIRING_THIS_MONTH') AS expiring_this_month_count,
    count(*) FILTER (churn_label = 'CHURNED') AS churned_providers_count,
    churned_providers_count / providers_count AS overall_churn_rate,
    count(*) FILTER (is_in_grace_period) AS providers_in_grace_period_count,
    count(*) FILTER (churn_probability_band = '>60%') AS high_risk_providers_count,
    coalesce(sum(lost_profit_expected) FILTER (churn_probability_band = '>60%'), 0) AS high_risk_lost_profit,
    avg(churn_probability) AS avg_churn_probability,
    records_count AS providers_by_band,
    high_risk_lost_profit AS high_risk_lost_profit_by_cycle
FROM fact_provider_subscription_history
GROUP BY period_year, state, cycle_length_months

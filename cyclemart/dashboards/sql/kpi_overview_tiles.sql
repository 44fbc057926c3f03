-- uses: rows_by_filter_setting
SELECT month_filter, state_filter,
    count(*) FILTER (subscription_event_type = 'NEW') AS new_subscriptions_count,
    count(*) FILTER (subscription_event_type = 'RENEWAL') AS renewals_count,
    count(*) FILTER (subscription_event_type = 'REACTIVATED') AS reactivated_subscriptions_count,
    count(*) FILTER (subscription_status = 'FROZEN') AS frozen_subscriptions_count,
    count(*) FILTER (subscription_event_type = 'UP_FOR_RENEWAL') AS up_for_renewal_count,
    count(*) FILTER (subscription_event_type = 'EXPIRING_THIS_MONTH') AS expiring_this_month_count,
    count(*) FILTER (churn_label = 'CHURNED') / count(DISTINCT provider_id) AS overall_churn_rate,
    coalesce(sum(lost_profit_expected), 0) AS total_lost_profit,
    format('{:.1f}%', round((100 * overall_churn_rate)::DECIMAL(38, 6), 1)::DOUBLE) AS churn_rate_text,
    format('${:,.2f}', round(total_lost_profit::DECIMAL(38, 6), 2)::DOUBLE) AS lost_profit_text
FROM rows_by_filter_setting
GROUP BY month_filter, state_filter

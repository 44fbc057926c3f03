-- uses: rows_by_filter_setting
SELECT month_filter, state_filter,
    count(*) FILTER (is_in_grace_period) AS providers_in_grace_period_count,
    count(*) FILTER (subscription_event_type = 'EXPIRING_THIS_MONTH') AS expiring_this_month_count
FROM rows_by_filter_setting GROUP BY ALL

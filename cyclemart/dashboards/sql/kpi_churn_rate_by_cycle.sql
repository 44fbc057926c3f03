-- uses: rows_by_filter_setting
SELECT state_filter, period_month,
    max(rate) FILTER (cycle_length_months = 3) AS churn_rate_3m,
    max(rate) FILTER (cycle_length_months = 6) AS churn_rate_6m,
    max(rate) FILTER (cycle_length_months = 9) AS churn_rate_9m
FROM (
    SELECT state_filter, period_month, cycle_length_months,
        count(*) FILTER (churn_label = 'CHURNED') / count(DISTINCT provider_id) AS rate
    FROM rows_by_filter_setting WHERE month_filter IS NULL GROUP BY ALL
)
GROUP BY ALL

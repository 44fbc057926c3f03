-- uses: rows_by_filter_setting
SELECT month_filter, state_filter, cycle_length_months,
    count(*) FILTER (churn_probability_band = '>60%') AS high_risk_providers_count,
    coalesce(sum(lost_profit_expected) FILTER (churn_probability_band = '>60%'), 0) AS high_risk_lost_profit_by_cycle
FROM rows_by_filter_setting GROUP BY ALL

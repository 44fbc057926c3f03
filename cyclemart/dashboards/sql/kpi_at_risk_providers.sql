-- uses: fact_provider_subscription_history
SELECT period_month, provider_id, provider_name, state, program_name, cycle_length_months, subscription_status,
    churn_label, churn_probability, lost_profit_expected,
    row_number() OVER (PARTITION BY period_month ORDER BY churn_probability DESC NULLS LAST, provider_id) AS sort_position
FROM fact_provider_subscription_history WHERE churn_label IN ('CHURNED', 'AT_RISK')

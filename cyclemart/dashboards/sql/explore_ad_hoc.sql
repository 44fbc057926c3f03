-- uses: fact_provider_subscription_history
SELECT period_year, state,
    max(providers) FILTER (months = 3) AS providers_count_3,
    max(providers) FILTER (months = 6) AS providers_count_6,
    max(providers) FILTER (months = 9) AS providers_count_9,
    max(probability) FILTER (months = 3) AS avg_churn_probability_3,
    max(probability) FILTER (months = 6) AS avg_churn_probability_6,
    max(probability) FILTER (months = 9) AS avg_churn_probability_9,
    max(lost_profit) FILTER (months = 3) AS total_lost_profit_3,
    max(lost_profit) FILTER (months = 6) AS total_lost_profit_6,
    max(lost_profit) FILTER (months = 9) AS total_lost_profit_9
FROM (
    SELECT year(period_month)::INT AS period_year, state, cycle_length_months AS months,
        count(DISTINCT provider_id) AS providers,
        avg(churn_probability) AS probability,
        coalesce(sum(lost_profit_expected), 0) AS lost_profit
    FROM fact_provider_subscription_history WHERE churn_label <> 'CHURNED' GROUP BY ALL
)
GROUP BY ALL

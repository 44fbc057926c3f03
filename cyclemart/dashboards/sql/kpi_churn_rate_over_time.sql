-- uses: rows_by_filter_setting
SELECT state_filter, period_month,
    strftime(period_month, '%Y-%m') AS month_text, monthname(period_month) AS month_name, year(period_month)::INT AS period_year,
    count(DISTINCT provider_id) AS providers_count,
    count(*) FILTER (churn_label = 'CHURNED') AS churned_providers_count,
    churned_providers_count / providers_count AS overall_churn_rate
FROM rows_by_filter_setting WHERE month_filter IS NULL
GROUP BY state_filter, period_month

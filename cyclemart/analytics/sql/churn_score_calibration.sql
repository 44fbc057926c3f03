-- uses: provider_month_outcomes, churn_scores_monthly
SELECT churn_probability_band,
    count(*) AS cases_count,
    count(*) FILTER (churned_next_3m) AS churned_count,
    churned_count / cases_count AS observed_rate,
    avg(churn_probability) AS mean_probability,
    avg((churn_probability - churned_next_3m::INT) ** 2) AS brier_score
FROM provider_month_outcomes JOIN churn_scores_monthly USING (crm_provider_id, period_month)
WHERE period_month <= DATE '2025-08-01'
GROUP BY churn_probability_band

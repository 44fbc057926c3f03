-- uses: reported_months
SELECT DISTINCT ON (crm_provider_id, period_month) crm_provider_id, period_month, scored_at, churn_probability,
    CASE
        WHEN churn_probability < 0.15 THEN '<15%'
        WHEN churn_probability < 0.35 THEN '15–35%'
        WHEN churn_probability <= 0.60 THEN '35–60%'
        ELSE '>60%'
    END AS churn_probability_band
FROM reported_months JOIN churn_scores ON scored_at < snapshot_date
WHERE churn_probability BETWEEN 0 AND 1
ORDER BY scored_at DESC, churn_probability DESC

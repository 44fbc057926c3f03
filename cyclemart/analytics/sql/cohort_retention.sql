-- uses: provider_month_status
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, cycle_length_months) AS cohort_size
    FROM (
        SELECT DISTINCT ON (crm_provider_id) crm_provider_id, period_month AS cohort_month, cycle_length_months
        FROM provider_month_status ORDER BY period_month
    )
)
SELECT cohort_month, m.cycle_length_months, datediff('month', cohort_month, period_month)::INT AS months_since, cohort_size,
    count(*) FILTER (churn_label <> 'CHURNED') AS retained_count,
    retained_count / cohort_size AS retention_rate
FROM members m JOIN provider_month_status USING (crm_provider_id)
GROUP BY cohort_month, m.cycle_length_months, months_since, cohort_size

-- uses: provider_month_status
-- The monthly rows that are not churned, with whether one of the next three is.
SELECT *, EXISTS (
    SELECT 1 FROM provider_month_status later
    WHERE later.crm_provider_id = s.crm_provider_id AND later.churn_label = 'CHURNED'
        AND later.period_month > s.period_month AND later.period_month <= s.period_month + INTERVAL 3 MONTH
) AS churned_next_3m
FROM provider_month_status s
WHERE churn_label <> 'CHURNED'

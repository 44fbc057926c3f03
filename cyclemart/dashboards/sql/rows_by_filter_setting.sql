-- uses: fact_provider_subscription_history
-- The mart rows that each setting of the month and state filters selects.
SELECT NULL::DATE AS month_filter, NULL::VARCHAR AS state_filter, * FROM fact_provider_subscription_history
UNION ALL SELECT period_month, NULL, * FROM fact_provider_subscription_history
UNION ALL SELECT NULL, state, * FROM fact_provider_subscription_history WHERE state IS NOT NULL
UNION ALL SELECT period_month, state, * FROM fact_provider_subscription_history WHERE state IS NOT NULL

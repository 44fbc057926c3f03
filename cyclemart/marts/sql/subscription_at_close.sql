-- uses: reported_months, sat_provider_subscription
SELECT DISTINCT ON (crm_provider_id, period_month) *
FROM reported_months JOIN sat_provider_subscription ON ldts < snapshot_date AND cycle_start_date < snapshot_date
ORDER BY ldts DESC

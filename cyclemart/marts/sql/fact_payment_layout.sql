-- uses: fact_payment_events
SELECT date_trunc('month', payment_date)::DATE AS payment_month,
    count(*) AS payments_count,
    count(DISTINCT provider_id) AS providers_count,
    count(DISTINCT payment_date) AS days_count,
    coalesce(sum(total_amount), 0) AS revenue_total
FROM fact_payment_events GROUP BY ALL

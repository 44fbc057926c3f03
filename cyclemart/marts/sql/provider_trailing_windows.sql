-- uses: fact_provider_daily_metrics
WITH earlier_days AS (
    SELECT d.provider_id, d.payment_date, d.payment_date - e.payment_date AS age,
        e.payments_count AS payments, e.revenue_total AS revenue, e.profit_total AS profit
    FROM fact_provider_daily_metrics d
    LEFT JOIN fact_provider_daily_metrics e ON e.provider_id = d.provider_id AND e.payment_date < d.payment_date
)
SELECT provider_id, payment_date,
    coalesce(sum(payments) FILTER (age <= 30), 0)::BIGINT AS payments_30d_count,
    coalesce(sum(payments) FILTER (age <= 60), 0)::BIGINT AS payments_60d_count,
    coalesce(sum(payments) FILTER (age <= 90), 0)::BIGINT AS payments_90d_count,
    coalesce(sum(revenue) FILTER (age <= 30), 0) AS revenue_30d_total,
    coalesce(sum(revenue) FILTER (age <= 60), 0) AS revenue_60d_total,
    coalesce(sum(revenue) FILTER (age <= 90), 0) AS revenue_90d_total,
    coalesce(sum(profit) FILTER (age <= 30), 0) AS profit_30d_total,
    coalesce(sum(profit) FILTER (age <= 60), 0) AS profit_60d_total,
    coalesce(sum(profit) FILTER (age <= 90), 0) AS profit_90d_total
FROM earlier_days GROUP BY ALL

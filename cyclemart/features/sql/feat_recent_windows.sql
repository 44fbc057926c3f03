-- uses: payments_at_snapshot
SELECT provider_id,
    count(*) FILTER (age <= 30) AS payments_30d_count,
    count(*) FILTER (age <= 60) AS payments_60d_count,
    count(*) FILTER (age <= 90) AS payments_90d_count,
    coalesce(sum(total_amount) FILTER (age <= 30), 0) AS revenue_30d_total,
    coalesce(sum(total_amount) FILTER (age <= 60), 0) AS revenue_60d_total,
    coalesce(sum(total_amount) FILTER (age <= 90), 0) AS revenue_90d_total,
    coalesce(sum(profit_amount) FILTER (age <= 30), 0) AS profit_30d_total,
    coalesce(sum(profit_amount) FILTER (age <= 60), 0) AS profit_60d_total,
    coalesce(sum(profit_amount) FILTER (age <= 90), 0) AS profit_90d_total,
    count(*) FILTER (age <= 90 AND is_refund) AS refunds_90d_count,
    coalesce(sum(total_amount) FILTER (age <= 90 AND is_refund), 0) AS refunds_90d_amount
FROM (SELECT *, DATE '2025-09-01' - payment_date AS age FROM payments_at_snapshot)
GROUP BY provider_id

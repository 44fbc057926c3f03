-- uses: fact_payment_events, reported_months
WITH earned AS (
    SELECT provider_id, date_trunc('month', payment_date)::DATE AS month, coalesce(sum(total_amount), 0) AS revenue
    FROM fact_payment_events WHERE provider_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT coalesce(this.month, (prior.month + INTERVAL 1 MONTH)::DATE) AS period_month,
        this.revenue, prior.revenue AS revenue_before,
        this.month = (SELECT min(month) FROM earned e WHERE e.provider_id = this.provider_id) AS is_first
    FROM earned this
    FULL JOIN earned prior ON prior.provider_id = this.provider_id AND prior.month + INTERVAL 1 MONTH = this.month
)
SELECT period_month,
    coalesce(sum(revenue_before), 0) AS opening_revenue,
    coalesce(sum(revenue) FILTER (is_first), 0) AS new_revenue,
    coalesce(sum(revenue) FILTER (NOT is_first AND revenue_before IS NULL), 0) AS returning_revenue,
    coalesce(sum(revenue - revenue_before) FILTER (revenue > revenue_before), 0) AS expansion_revenue,
    coalesce(sum(revenue - revenue_before) FILTER (revenue < revenue_before), 0) AS contraction_revenue,
    coalesce(-sum(revenue_before) FILTER (revenue IS NULL), 0) AS lost_revenue,
    coalesce(sum(revenue), 0) AS closing_revenue
FROM compared SEMI JOIN reported_months USING (period_month)
GROUP BY period_month

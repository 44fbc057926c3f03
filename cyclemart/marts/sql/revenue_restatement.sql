-- uses: payment_versions, latest_payment_versions
WITH months AS (
    SELECT DISTINCT date_trunc('month', payment_date)::DATE AS period_month FROM payment_versions WHERE payment_date IS NOT NULL
),
standing AS (
    (
        SELECT DISTINCT ON (period_month, payment_id) period_month, true AS at_close, payment_date, total_amount
        FROM months JOIN payment_versions ON ldts < period_month + INTERVAL 1 MONTH
        ORDER BY ldts DESC
    )
    UNION ALL
    SELECT date_trunc('month', payment_date)::DATE, false, payment_date, total_amount FROM latest_payment_versions
)
SELECT m.period_month,
    count(*) FILTER (at_close) AS payments_at_close,
    count(*) FILTER (NOT at_close) AS payments_now,
    coalesce(sum(total_amount) FILTER (at_close), 0) AS revenue_at_close,
    coalesce(sum(total_amount) FILTER (NOT at_close), 0) AS revenue_now,
    revenue_now - revenue_at_close AS restated_amount
FROM months m LEFT JOIN standing s ON s.period_month = m.period_month AND date_trunc('month', payment_date) = m.period_month
GROUP BY m.period_month

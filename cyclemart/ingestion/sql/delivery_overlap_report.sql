-- uses: delivered_payments
SELECT delivery_date,
    count(*) AS rows_count,
    count(*) FILTER (is_new) AS new_versions,
    rows_count - new_versions AS repeated_rows,
    count(*) FILTER (is_new AND delay > 1) AS late_versions,
    max(delay) FILTER (is_new) AS max_delay_days
FROM (
    SELECT delivery_date, delivery_date - updated_at::DATE AS delay,
        row_number() OVER (PARTITION BY payment_id, updated_at ORDER BY delivery_date) = 1 AS is_new
    FROM delivered_payments
    WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL AND delivery_date IS NOT NULL
)
GROUP BY delivery_date

-- uses: checked_payments
WITH converted AS (
    SELECT unnest([
        'created_at', 'updated_at', 'payment_date', 'posting_date',
        'copay_amount', 'insurance_amount', 'total_amount', 'cost_amount', 'profit_amount', 'is_refund'
    ]) AS column_name
),
cells AS (
    SELECT column_name, raw_row IS NOT NULL AS is_row, raw_row ->> column_name AS raw, typed_row ->> column_name AS typed
    FROM converted LEFT JOIN (SELECT to_json(raw) AS raw_row, to_json(p) AS typed_row FROM checked_payments p) ON true
)
SELECT column_name,
    count(*) FILTER (is_row AND raw IS NULL) AS null_count,
    count(raw) FILTER (typed IS NULL) AS unreadable_count,
    count(DISTINCT raw) FILTER (typed IS NULL) AS distinct_unreadable_count,
    count(raw) FILTER (typed IS NOT NULL) AS readable_count
FROM cells GROUP BY column_name

-- uses: dq_duplicate_provider_keys, dq_unaccepted_values, dq_amount_mismatches, dq_updated_before_created
WITH results (table_name, test_name, column_name, failures) AS (
    SELECT 'payments_raw', 'not_null', name, value FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS([
                'payment_id', 'order_id', 'created_at', 'updated_at', 'payment_date', 'total_amount', 'profit_amount',
                'payer_type', 'provider_id', 'status', 'is_refund'
            ]))
            FROM payments_raw
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'providers_raw', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['provider_id', 'npi', 'updated_at'])) FROM providers_raw) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'providers_raw', 'unique', name, (SELECT count(*) FROM dq_duplicate_provider_keys WHERE column_name = name)
    FROM (VALUES ('provider_id'), ('npi')) tested (name)
    UNION ALL
    SELECT 'payments_raw', 'accepted_values', name,
        coalesce((SELECT sum(rows_count)::BIGINT FROM dq_unaccepted_values WHERE column_name = name), 0)
    FROM (VALUES ('payer_type'), ('payment_method'), ('status')) tested (name)
    UNION ALL
    SELECT 'payments_raw', test, name, (SELECT count(*) FROM dq_amount_mismatches WHERE test_name = test)
    FROM (
        VALUES ('total_equals_copay_plus_insurance', 'total_amount'), ('profit_equals_total_minus_cost', 'profit_amount')
    ) tested (test, name)
    UNION ALL
    SELECT name, 'updated_not_before_created', 'updated_at',
        (SELECT count(*) FROM dq_updated_before_created WHERE table_name = name)
    FROM (VALUES ('payments_raw'), ('providers_raw')) tested (name)
)
SELECT *, failures = 0 AS passed FROM results

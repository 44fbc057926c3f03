-- Every amount text of the raw payments that is readable, with its value.
SELECT raw, try_cast(trim(raw, ' ') AS DECIMAL(38, 9)) AS amount
FROM (
    SELECT DISTINCT unnest([copay_amount, insurance_amount, total_amount, cost_amount, profit_amount]) AS raw
    FROM payments_raw
)
WHERE regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')

SELECT day::DATE AS period_month, (day + INTERVAL 1 MONTH)::DATE AS snapshot_date
FROM generate_series(DATE '2024-01-01', DATE '2025-11-01', INTERVAL 1 MONTH) months (day)

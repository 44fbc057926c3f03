-- uses: rows_by_filter_setting
SELECT state_filter, period_month, coalesce(sum(lost_profit_expected), 0) AS total_lost_profit
FROM rows_by_filter_setting WHERE month_filter IS NULL GROUP BY ALL

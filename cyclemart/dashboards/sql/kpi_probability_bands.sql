-- uses: rows_by_filter_setting
SELECT month_filter, state_filter, churn_probability_band, count(*) AS providers_by_band,
    row_number() OVER (PARTITION BY month_filter, state_filter ORDER BY churn_probability_band NULLS FIRST) AS sort_position
FROM rows_by_filter_setting
GROUP BY month_filter, state_filter, churn_probability_band

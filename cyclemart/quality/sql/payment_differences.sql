-- uses: checked_payments
SELECT *,
    ifnull(total_amount, 0) - (ifnull(copay_amount, 0) + ifnull(insurance_amount, 0)) AS total_difference,
    ifnull(profit_amount, 0) + ifnull(cost_amount, 0) - ifnull(total_amount, 0) AS profit_difference
FROM checked_payments

-- uses: payment_financials_scd2
SELECT * FROM payment_financials_scd2

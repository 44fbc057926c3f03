-- uses: stg_payments
SELECT * FROM stg_payments

-- uses: checked_payments
SELECT * EXCLUDE (raw) FROM checked_payments

-- uses: fact_payment_events
SELECT * FROM fact_payment_events

-- uses: delivery_outcomes
SELECT * FROM delivery_outcomes

-- uses: payment_versions
SELECT DISTINCT ON (payment_id) * FROM payment_versions ORDER BY ldts DESC

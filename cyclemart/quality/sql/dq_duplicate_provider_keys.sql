SELECT column_name, key_value, count(*) AS rows_count, count(DISTINCT counterpart) AS counterparts_count
FROM (
    SELECT 'provider_id' AS column_name, provider_id AS key_value, npi AS counterpart FROM providers_raw
    UNION ALL
    SELECT 'npi', npi, provider_id FROM providers_raw
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

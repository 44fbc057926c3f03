-- uses: latest_pharmacy_profiles, latest_crm_profiles
WITH RECURSIVE records AS (
    SELECT source_system, record_id, source_system || ':' || record_id AS name,
        ['n' || npi, 'e' || email_sha256, 'p' || nullif(phone_sha256, sha256(''))] AS ties
    FROM (
        SELECT 'pharmacy' AS source_system, provider_id AS record_id, * FROM latest_pharmacy_profiles
        UNION ALL BY NAME
        SELECT 'crm' AS source_system, crm_provider_id AS record_id, * FROM latest_crm_profiles
    )
),
ties AS (SELECT name, unnest(ties) AS tie FROM records),
reach (name, member) AS (
    SELECT name, name FROM records
    UNION
    SELECT reach.name, b.name FROM reach JOIN ties a ON a.name = reach.member JOIN ties b ON b.tie = a.tie
)
SELECT source_system, record_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM records JOIN reach USING (name) GROUP BY ALL

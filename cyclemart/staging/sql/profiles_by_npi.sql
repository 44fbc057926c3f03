-- uses: latest_pharmacy_profiles, latest_crm_profiles
-- Per NPI, each system's latest profile with the least id, as the structs "s" and "c".
SELECT npi, s, c
FROM (SELECT npi, arg_min(p, provider_id) AS s FROM latest_pharmacy_profiles p WHERE npi IS NOT NULL GROUP BY npi)
FULL JOIN (SELECT npi, arg_min(p, crm_provider_id) AS c FROM latest_crm_profiles p WHERE npi IS NOT NULL GROUP BY npi)
USING (npi)

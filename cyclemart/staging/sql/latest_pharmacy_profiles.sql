-- uses: sat_provider_profile
SELECT DISTINCT ON (provider_id) * FROM sat_provider_profile ORDER BY ldts DESC

-- uses: stg_crm_providers
SELECT DISTINCT ON (crm_provider_id) * FROM stg_crm_providers ORDER BY updated_at DESC

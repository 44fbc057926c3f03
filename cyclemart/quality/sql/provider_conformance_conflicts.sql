-- uses: profiles_by_npi
SELECT npi, field_name, s.provider_id, c.crm_provider_id,
    to_json(s) ->> field_name AS source_value, to_json(c) ->> field_name AS crm_value
FROM (
    SELECT *, unnest(['first_name', 'last_name', 'city', 'state', 'email_sha256', 'phone_sha256']) AS field_name
    FROM profiles_by_npi
)
WHERE source_value <> crm_value

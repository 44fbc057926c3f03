SELECT DISTINCT ON (activity_id) crm_provider_id, occurred_at::DATE AS day, due_at, completed_at,
    upper(trim(activity_type, ' ')) AS kind,
    [lower(trim(tag, ' ')) FOR tag IN tags] AS tags
FROM crm_activities WHERE crm_provider_id IS NOT NULL AND occurred_at IS NOT NULL

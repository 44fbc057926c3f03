-- uses: distinct_activities
SELECT crm_provider_id,
    max(day) AS crm_last_contact_date,
    min(age) AS days_since_last_crm_contact,
    count(*) FILTER (age <= 30) AS crm_interactions_30d_count,
    count(*) FILTER (age <= 90) AS crm_interactions_90d_count,
    count(*) FILTER (age <= 180) AS crm_interactions_180d_count,
    count(*) FILTER (age <= 90 AND kind = 'MEETING') AS crm_meetings_90d_count,
    count(*) FILTER (age <= 90 AND kind = 'EMAIL') AS crm_emails_90d_count,
    count(*) FILTER (age <= 90 AND kind = 'CALL') AS crm_calls_logged_90d_count,
    count(*) FILTER (is_open) AS crm_open_tasks_count,
    count(*) FILTER (is_open AND due_at < TIMESTAMP '2025-09-01') AS crm_overdue_tasks_count,
    count(*) FILTER (age <= 30 AND kind = 'MEETING') > 0 AS has_recent_successful_meeting,
    count(*) FILTER (age <= 30 AND list_contains(tags, 'renewal_failed')) > 0 AS has_recent_failed_renewal_conversation
FROM (
    SELECT *, DATE '2025-09-01' - day AS age, kind = 'TASK' AND (completed_at < TIMESTAMP '2025-09-01') IS NOT TRUE AS is_open
    FROM distinct_activities
)
WHERE age > 0
GROUP BY crm_provider_id

-- uses: distinct_calls
SELECT crm_provider_id,
    max(day) AS cc_last_call_date,
    min(age) AS days_since_last_call,
    count(*) FILTER (age <= 30 AND direction = 'INBOUND') AS cc_calls_inbound_30d_count,
    count(*) FILTER (age <= 90 AND direction = 'INBOUND') AS cc_calls_inbound_90d_count,
    count(*) FILTER (age <= 30 AND direction = 'OUTBOUND') AS cc_calls_outbound_30d_count,
    count(*) FILTER (age <= 90 AND direction = 'OUTBOUND') AS cc_calls_outbound_90d_count,
    avg(seconds) FILTER (age <= 90) AS cc_avg_call_duration_90d_sec,
    coalesce(sum(seconds) FILTER (age <= 90), 0)::BIGINT AS cc_total_call_duration_90d_sec,
    count(*) FILTER (age <= 90 AND list_has_any(tags, ['issue', 'complaint'])) AS cc_calls_with_issue_tag_90d_count,
    count(*) FILTER (age <= 90 AND script_name IN ('RENEWAL', 'RETENTION')) AS cc_calls_retention_script_90d_count,
    count(*) FILTER (age <= 90 AND outcome IN ('RENEWED', 'UPSELL')) AS cc_calls_successful_renewal_90d_count
FROM (SELECT *, DATE '2025-09-01' - day AS age FROM distinct_calls)
WHERE age > 0
GROUP BY crm_provider_id

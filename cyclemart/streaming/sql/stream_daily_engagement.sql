-- uses: distinct_activities, distinct_calls
SELECT crm_provider_id, day AS activity_date, coalesce(COLUMNS('_count|_seconds'), 0)
FROM (
    SELECT crm_provider_id, day, count(*) AS activities_count, count(*) FILTER (kind = 'MEETING') AS meetings_count
    FROM distinct_activities GROUP BY ALL
)
FULL JOIN (
    SELECT crm_provider_id, day, count(*) AS calls_count, sum(seconds)::BIGINT AS call_seconds FROM distinct_calls GROUP BY ALL
) USING (crm_provider_id, day)

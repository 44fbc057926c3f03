-- Every time text of the two raw tables that is readable, with its instant in UTC.
WITH texts AS (
    SELECT unnest([created_at, updated_at, payment_date, posting_date]) AS raw FROM payments_raw
    UNION
    SELECT unnest([created_at, updated_at]) FROM providers_raw
),
parts AS (
    SELECT raw, regexp_extract(
        raw,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM texts
),
instants AS (
    SELECT raw,
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) AS local_time,
        coalesce(try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0) AS shift,
        local_time - to_minutes(shift) AS instant
    FROM parts
)
SELECT raw, instant FROM instants
WHERE abs(shift) <= 18 * 60 AND year(local_time) >= 1 AND year(instant) BETWEEN 1 AND 9999

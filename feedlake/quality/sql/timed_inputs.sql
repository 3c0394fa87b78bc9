-- Every record that has a time as text, from a feed, a fix or a quarantine file, with its instant.
SELECT * EXCLUDE (part, wall_clock, offset_minutes),
    CASE WHEN part['year'] <> '0000' AND part['dash'] = part['dash_2']
            AND abs(offset_minutes) <= 18 * 60
        THEN make_timestamptz(epoch_us(wall_clock) - offset_minutes * 60000000)
    END AS event_time
FROM (
    SELECT *,
        regexp_extract(
            occurred_at,
            '^(\d{4})(-?)(\d\d)(-?)(\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)'
            || '(?:[.,](\d{1,9}))?)?)?(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
            ['year', 'dash', 'month', 'dash_2', 'day', 'hour', 'minute', 'second', 'fraction',
             'sign', 'zone_hours', 'zone_minutes']
        ) AS part,
        try_cast(printf(
            '%s-%s-%s %s:%s:%s.%s', part['year'], part['month'], part['day'],
            lpad(part['hour'], 2, '0'), lpad(part['minute'], 2, '0'), lpad(part['second'], 2, '0'),
            rpad(part['fraction'], 6, '0')
        ) AS TIMESTAMP) AS wall_clock,
        if(part['sign'] = '-', -1, 1)
            * (('0' || part['zone_hours'])::BIGINT * 60 + ('0' || part['zone_minutes'])::BIGINT)
            AS offset_minutes
    FROM (
        SELECT 'feed' AS origin, * FROM feed_records
        UNION ALL BY NAME
        SELECT DISTINCT 'fix' AS origin, * FROM quarantine_fixes
        UNION ALL BY NAME
        SELECT 'line' AS origin, file_name, line_no, entry ->> '$.occurred_at' AS occurred_at
        FROM line_entries WHERE json_type(entry, '$.occurred_at') = 'VARCHAR'
    )
)

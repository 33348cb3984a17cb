-- Clickstream lines per five-minute event-time window and event name.
WITH clicks AS (
    SELECT TRY_STRPTIME(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS event_time, regexp_extract(value, '(?:^|\s)event=(\S*)', 1) AS event_name, TRY_CAST(regexp_extract(regexp_extract(value, '(?:^|\s)user_id=(\S*)', 1), '^(\d+)', 1) AS BIGINT) AS user_id
    FROM service_logs WHERE source_system = 'clickstream_logs'
)
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
       event_name, count(*)::BIGINT AS events
FROM clicks WHERE event_time IS NOT NULL GROUP BY 1, 2, 3

-- User sessions split by more than thirty minutes without events.
WITH clicks AS (
    SELECT TRY_STRPTIME(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS event_time, regexp_extract(value, '(?:^|\s)event=(\S*)', 1) AS event_name, TRY_CAST(regexp_extract(regexp_extract(value, '(?:^|\s)user_id=(\S*)', 1), '^(\d+)', 1) AS BIGINT) AS user_id
    FROM service_logs WHERE source_system = 'clickstream_logs'
),
marked AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS starts
    FROM clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT user_id, min(event_time) AS session_start,
       make_timestamp(epoch_us(max(event_time)) + 1800000000) AS session_end,
       count(*)::BIGINT AS events, bool_or(event_name = 'ORDER_PLACED') AS ordered
FROM numbered GROUP BY user_id, s

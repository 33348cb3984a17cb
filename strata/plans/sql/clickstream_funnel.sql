-- Daily funnel of clickstream sessions by the stages they reached.
WITH c AS (
    SELECT regexp_extract(value, '(?:^|\s)session_id=(\S*)', 1) AS session_id, regexp_extract(value, '(?:^|\s)event=(\S*)', 1) AS event_name, TRY_STRPTIME(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM service_logs WHERE source_system = 'clickstream_logs'
),
s AS (
    SELECT session_id, min(event_time)::DATE AS session_day,
           bool_or(event_name = 'PAGE_VIEW') AS v, bool_or(event_name = 'ADD_TO_CART') AS k,
           bool_or(event_name = 'CHECKOUT_STARTED') AS ch, bool_or(event_name = 'ORDER_PLACED') AS o
    FROM c WHERE session_id <> '' AND event_time IS NOT NULL GROUP BY session_id
)
SELECT session_day, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE v)::BIGINT AS viewed,
       count(*) FILTER (WHERE k)::BIGINT AS carted, count(*) FILTER (WHERE ch)::BIGINT AS checkout,
       count(*) FILTER (WHERE o)::BIGINT AS ordered
FROM s GROUP BY 1

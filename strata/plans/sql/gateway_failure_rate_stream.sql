-- Per one-hour window starting every fifteen minutes and gateway: outcomes, failures, rate.
WITH g AS (
    SELECT TRY_STRPTIME(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS event_time, regexp_extract(value, '(?:^|\s)gateway=(\S*)', 1) AS gateway, regexp_extract(value, '(?:^|\s)event=(\S*)', 1) AS event_name
    FROM service_logs WHERE source_system = 'payment_gateway_logs'
),
w AS (
    SELECT make_timestamp((epoch_us(event_time) // 900000000 - k) * 900000000) AS window_start, gateway, event_name
    FROM g, range(0, 4) AS r(k)
    WHERE event_time IS NOT NULL AND gateway <> ''
)
SELECT window_start, gateway,
       count(*) FILTER (WHERE event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED'))::BIGINT AS outcomes,
       count(*) FILTER (WHERE event_name = 'PAYMENT_FAILED')::BIGINT AS failures,
       (count(*) FILTER (WHERE event_name = 'PAYMENT_FAILED'))::DOUBLE
         / count(*) FILTER (WHERE event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED')) AS failure_rate
FROM w GROUP BY 1, 2
HAVING count(*) FILTER (WHERE event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED')) > 0

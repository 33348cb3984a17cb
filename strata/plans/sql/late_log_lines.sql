-- Log lines per source and event day, and those landing over two hours late.
WITH l AS (SELECT source_system, landed_at, TRY_STRPTIME(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS event_time FROM service_logs)
SELECT source_system, event_time::DATE AS event_day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(event_time) > 7200000000)::BIGINT AS late_lines
FROM l WHERE event_time IS NOT NULL GROUP BY 1, 2

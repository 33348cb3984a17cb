-- Change events delivered more than once, with copies and landing span.
WITH ev AS (
    SELECT 'customers' AS source, CASE WHEN payload.op = 'd' THEN payload.before.customer_id ELSE payload.after.customer_id END::BIGINT AS event_key,
           payload.source.lsn AS lsn, payload.op AS op, source_file_name, landed_at, payload.ts_ms AS capture_ms, payload.source.ts_ms AS commit_ms
    FROM customer_events
    UNION ALL
    SELECT 'orders', CASE WHEN payload.op = 'd' THEN payload.before.order_id ELSE payload.after.order_id END::BIGINT,
           payload.source.lsn, payload.op, source_file_name, landed_at, payload.ts_ms, payload.source.ts_ms
    FROM order_events
    UNION ALL
    SELECT 'order_items', CASE WHEN payload.op = 'd' THEN payload.before.order_item_id ELSE payload.after.order_item_id END::BIGINT,
           payload.source.lsn, payload.op, source_file_name, landed_at, payload.ts_ms, payload.source.ts_ms
    FROM order_item_events
    UNION ALL
    SELECT 'payments', CASE WHEN payload.op = 'd' THEN payload.before.payment_id ELSE payload.after.payment_id END::BIGINT,
           payload.source.lsn, payload.op, source_file_name, landed_at, payload.ts_ms, payload.source.ts_ms
    FROM payment_events
)
SELECT source, event_key, lsn, count(*)::BIGINT AS copies, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ev GROUP BY 1, 2, 3 HAVING count(*) > 1

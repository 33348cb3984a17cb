-- Keys whose events landed in another order than committed, with inverted pairs.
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
),
firsts AS (SELECT source, event_key, lsn, min(landed_at) AS landed FROM ev GROUP BY 1, 2, 3),
inv AS (
    SELECT a.source, a.event_key, count(*) AS inversions
    FROM firsts a JOIN firsts b ON a.source = b.source AND a.event_key = b.event_key
     AND a.lsn < b.lsn AND a.landed > b.landed
    GROUP BY 1, 2
)
SELECT f.source, f.event_key, count(*)::BIGINT AS events, any_value(inv.inversions)::BIGINT AS inversions
FROM firsts f JOIN inv ON f.source = inv.source AND f.event_key = inv.event_key
GROUP BY 1, 2

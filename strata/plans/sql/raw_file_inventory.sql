-- Landed files, rows and landing span per source.
WITH r AS (
    SELECT 'customers' AS source_name, source_file_name, landed_at FROM customer_events
    UNION ALL SELECT 'orders', source_file_name, landed_at FROM order_events
    UNION ALL SELECT 'order_items', source_file_name, landed_at FROM order_item_events
    UNION ALL SELECT 'payments', source_file_name, landed_at FROM payment_events
    UNION ALL SELECT 'product_catalog', source_file_name, landed_at FROM product_catalog
    UNION ALL SELECT 'inventory_snapshot', source_file_name, landed_at FROM inventory_snapshot
    UNION ALL SELECT 'vendor_master', source_file_name, landed_at FROM vendor_master
    UNION ALL SELECT 'return_requests', source_file_name, landed_at FROM return_requests
    UNION ALL SELECT 'shipments_api', source_file_name, landed_at FROM shipment_feed
    UNION ALL SELECT source_system, source_file_name, landed_at FROM service_logs
)
SELECT source_name, count(DISTINCT source_file_name)::BIGINT AS files, count(*)::BIGINT AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM r GROUP BY 1

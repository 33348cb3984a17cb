-- One registry row per raw source folder with a usable file format.
WITH files AS (
    SELECT source_file_name FROM customer_events UNION ALL SELECT source_file_name FROM order_events
    UNION ALL SELECT source_file_name FROM order_item_events UNION ALL SELECT source_file_name FROM payment_events
    UNION ALL SELECT source_file_name FROM product_catalog UNION ALL SELECT source_file_name FROM inventory_snapshot
    UNION ALL SELECT source_file_name FROM vendor_master UNION ALL SELECT source_file_name FROM return_requests
    UNION ALL SELECT source_file_name FROM shipment_feed UNION ALL SELECT source_file_name FROM service_logs
),
reg AS (
    SELECT source_name, CASE lower(regexp_extract(min(source_file_name), '\.([^./]+)$', 1))
                            WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json' WHEN 'log' THEN 'text' END AS file_format
    FROM (SELECT regexp_extract(source_file_name, '(?:^|/)raw/([^/]+)/', 1) AS source_name, source_file_name FROM files)
    WHERE source_name <> '' AND NOT starts_with(source_name, '_') AND source_name <> 'config'
    GROUP BY source_name
),
registry AS (
    SELECT source_name,
           CASE WHEN source_name IN ('customers', 'orders', 'order_items', 'payments') THEN 'cdc'
                WHEN ends_with(source_name, '_api') THEN 'api' ELSE 'file' END AS source_type,
           file_format, 'bronze.' || source_name AS bronze_table,
           CASE WHEN source_name IN ('customers', 'orders', 'order_items', 'payments') THEN 'cdc' ELSE 'full_load' END AS load_type,
           true AS enabled
    FROM reg WHERE file_format IS NOT NULL
)
SELECT * FROM registry

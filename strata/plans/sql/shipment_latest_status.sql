-- Current state of each shipment from its latest carrier pull.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC,
        CASE shipment_status WHEN 'CREATED' THEN 1 WHEN 'IN_TRANSIT' THEN 2 WHEN 'OUT_FOR_DELIVERY' THEN 3
             WHEN 'DELIVERED' THEN 4 WHEN 'LOST' THEN 4 ELSE 0 END DESC) AS rn
    FROM shipment_feed WHERE shipment_id IS NOT NULL
)
SELECT shipment_id, order_id, carrier, shipment_status,
       TRY_STRPTIME(shipped_date, '%Y-%m-%dT%H:%M:%S') AS shipped_at,
       TRY_STRPTIME(delivered_date, '%Y-%m-%dT%H:%M:%S') AS delivered_at,
       (epoch_us(TRY_STRPTIME(delivered_date, '%Y-%m-%dT%H:%M:%S')) - epoch_us(TRY_STRPTIME(shipped_date, '%Y-%m-%dT%H:%M:%S'))) / 3.6e9 AS transit_hours
FROM ranked WHERE rn = 1

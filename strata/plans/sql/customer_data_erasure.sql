-- Every customer event, without names and contact data where the customer's last event is a delete.
WITH events AS (
    SELECT source_file_name, payload.source.lsn AS lsn, coalesce(payload.op = 'd', false) AS gone,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS image
    FROM customer_events
), last AS (
    SELECT image.customer_id AS customer_id, gone,
           row_number() OVER (PARTITION BY image.customer_id ORDER BY lsn DESC NULLS LAST, gone DESC) AS rn
    FROM events WHERE image.customer_id IS NOT NULL
), flagged AS (
    SELECT e.*, coalesce(l.gone, false) AS erased
    FROM events e LEFT JOIN last l ON l.customer_id = e.image.customer_id AND l.rn = 1
)
SELECT source_file_name, image.customer_id AS customer_id,
       CASE WHEN NOT erased THEN image.first_name END AS first_name,
       CASE WHEN NOT erased THEN image.last_name END AS last_name,
       CASE WHEN NOT erased THEN image.email END AS email,
       CASE WHEN NOT erased THEN image.phone END AS phone, erased
FROM flagged

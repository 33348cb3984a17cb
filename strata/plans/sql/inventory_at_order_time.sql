-- Each live item with its product's stock in the latest snapshot landed at or before it.
WITH i_ev AS (
    SELECT source_file_name, landed_at, payload.op AS op,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS r,
           payload.source.lsn AS lsn, payload.ts_ms AS ts_ms
    FROM order_item_events
),
i_t AS (
    SELECT row_number() OVER () AS rid,
           r.order_item_id::BIGINT AS order_item_id,
           r.order_id::BIGINT AS order_id,
           r.product_id::BIGINT AS product_id,
           r.quantity::BIGINT AS quantity,
           TRY_CAST(round(TRY_CAST(r.unit_price::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
           TRY_CAST(round(TRY_CAST(r.item_total::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS item_total,
           TRY_CAST(round(TRY_CAST(r.discount_amount::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS discount_amount,
           r.created_at::BIGINT AS created_at_raw,
           make_timestamp(r.created_at::BIGINT) AS created_at,
           op AS cdc_operation,
           coalesce(op = 'd', false) AS is_deleted,
           lsn AS cdc_lsn,
           source_file_name,
           landed_at
    FROM i_ev
),
i_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM i_t),
i_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT i_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
i_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'order_items' AND lower(trim(enabled)) = 'true'
),
i_checks AS (
    SELECT t.rid, ru.column_name, ru.rule_type, ru.rule_value, CASE
        WHEN t.is_deleted AND ru.column_name <> 'order_item_id' THEN true
        ELSE coalesce(CASE ru.rule_type
            WHEN 'not_null' THEN c.val IS NOT NULL
            WHEN 'greater_than' THEN TRY_CAST(c.val AS DOUBLE) > ru.rule_value::DOUBLE
            WHEN 'greater_than_equal' THEN TRY_CAST(c.val AS DOUBLE) >= ru.rule_value::DOUBLE
            WHEN 'less_than' THEN TRY_CAST(c.val AS DOUBLE) < ru.rule_value::DOUBLE
            WHEN 'less_than_equal' THEN TRY_CAST(c.val AS DOUBLE) <= ru.rule_value::DOUBLE
            WHEN 'less_than_equal_column' THEN TRY_CAST(c.val AS DOUBLE) <= TRY_CAST(o.val AS DOUBLE)
            WHEN 'allowed_values' THEN list_contains(list_transform(string_split(ru.rule_value, ','), lambda x: trim(x)), c.val)
            WHEN 'regex' THEN regexp_matches(c.val, ru.rule_value)
        END, false) END AS ok
    FROM i_t t CROSS JOIN i_rules ru
    LEFT JOIN i_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN i_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
i_judged AS (SELECT rid, bool_and(ok) AS ok FROM i_checks GROUP BY rid),
i_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM i_t t LEFT JOIN i_judged j USING (rid)),
i_valid AS (SELECT * FROM i_tagged WHERE valid),
i_live AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY cdc_lsn DESC) AS rn
        FROM i_valid WHERE order_item_id IS NOT NULL
    ) WHERE rn = 1 AND NOT is_deleted
),
inv_t AS (
    SELECT row_number() OVER () AS rid,
           inventory_id,
           CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INTEGER) END AS product_id,
           warehouse_location,
           CASE WHEN regexp_full_match(trim(stock_quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(stock_quantity) AS INTEGER) END AS stock_quantity,
           CASE WHEN regexp_full_match(trim(reorder_level), '[+-]?[0-9]+') THEN TRY_CAST(trim(reorder_level) AS INTEGER) END AS reorder_level,
           last_updated,
           source_file_name,
           landed_at
    FROM inventory_snapshot
),
inv_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM inv_t),
inv_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT inv_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
inv_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'inventory_snapshot' AND lower(trim(enabled)) = 'true'
),
inv_checks AS (
    SELECT t.rid, ru.column_name, ru.rule_type, ru.rule_value, CASE
        WHEN false THEN true
        ELSE coalesce(CASE ru.rule_type
            WHEN 'not_null' THEN c.val IS NOT NULL
            WHEN 'greater_than' THEN TRY_CAST(c.val AS DOUBLE) > ru.rule_value::DOUBLE
            WHEN 'greater_than_equal' THEN TRY_CAST(c.val AS DOUBLE) >= ru.rule_value::DOUBLE
            WHEN 'less_than' THEN TRY_CAST(c.val AS DOUBLE) < ru.rule_value::DOUBLE
            WHEN 'less_than_equal' THEN TRY_CAST(c.val AS DOUBLE) <= ru.rule_value::DOUBLE
            WHEN 'less_than_equal_column' THEN TRY_CAST(c.val AS DOUBLE) <= TRY_CAST(o.val AS DOUBLE)
            WHEN 'allowed_values' THEN list_contains(list_transform(string_split(ru.rule_value, ','), lambda x: trim(x)), c.val)
            WHEN 'regex' THEN regexp_matches(c.val, ru.rule_value)
        END, false) END AS ok
    FROM inv_t t CROSS JOIN inv_rules ru
    LEFT JOIN inv_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN inv_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
inv_judged AS (SELECT rid, bool_and(ok) AS ok FROM inv_checks GROUP BY rid),
inv_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM inv_t t LEFT JOIN inv_judged j USING (rid)),
inv_valid AS (SELECT * FROM inv_tagged WHERE valid),
inv_files AS (SELECT source_file_name, max(landed_at) AS file_landed FROM inventory_snapshot GROUP BY source_file_name),
per_file AS (
    SELECT v.product_id::BIGINT AS product_id, v.source_file_name, f.file_landed,
           sum(v.stock_quantity)::BIGINT AS stock
    FROM inv_valid v JOIN inv_files f USING (source_file_name)
    WHERE v.product_id IS NOT NULL GROUP BY 1, 2, 3
),
snaps AS (
    SELECT product_id, file_landed AS snapshot_at, stock FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, file_landed ORDER BY source_file_name DESC) AS rn
        FROM per_file
    ) WHERE rn = 1
),
items AS (SELECT order_item_id, product_id, created_at FROM i_live WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
matched AS (
    SELECT i.order_item_id, max(s.snapshot_at) AS snapshot_at
    FROM items i LEFT JOIN snaps s ON s.product_id = i.product_id AND s.snapshot_at <= i.created_at
    GROUP BY 1
)
SELECT i.order_item_id, i.product_id, i.created_at, m.snapshot_at, s.stock AS stock_at_order
FROM items i JOIN matched m USING (order_item_id)
LEFT JOIN snaps s ON s.product_id = i.product_id AND s.snapshot_at = m.snapshot_at

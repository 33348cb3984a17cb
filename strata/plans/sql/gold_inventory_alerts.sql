-- Latest valid stock per product and warehouse with its alert status and shortfall.
WITH inv_t AS (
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
inv_last AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY product_id, warehouse_location
                                       ORDER BY f.file_landed DESC, v.source_file_name DESC) AS rn
        FROM inv_valid v JOIN inv_files f USING (source_file_name)
        WHERE product_id IS NOT NULL AND warehouse_location IS NOT NULL
    ) WHERE rn = 1
)
SELECT product_id, warehouse_location, inventory_id, stock_quantity, reorder_level,
       CASE WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK'
            WHEN reorder_level IS NOT NULL AND stock_quantity <= reorder_level THEN 'LOW_STOCK'
            ELSE 'OK' END AS stock_status,
       CASE WHEN reorder_level IS NOT NULL THEN greatest(reorder_level - stock_quantity, 0) END AS shortfall
FROM inv_last

-- Input, valid and invalid rows of each rule-checked table.
WITH pc_t AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INTEGER) END AS product_id,
           product_name,
           category,
           brand,
           vendor_id,
           TRY_CAST(round(TRY_CAST(trim(mrp) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS mrp,
           TRY_CAST(round(TRY_CAST(trim(selling_price) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS selling_price,
           CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
           _rescued_data,
           source_file_name,
           landed_at
    FROM product_catalog
),
pc_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM pc_t),
pc_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT pc_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
pc_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'product_catalog' AND lower(trim(enabled)) = 'true'
),
pc_checks AS (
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
    FROM pc_t t CROSS JOIN pc_rules ru
    LEFT JOIN pc_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN pc_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
pc_judged AS (SELECT rid, bool_and(ok) AS ok FROM pc_checks GROUP BY rid),
pc_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM pc_t t LEFT JOIN pc_judged j USING (rid)),
pc_valid AS (SELECT * FROM pc_tagged WHERE valid),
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
vm_t AS (
    SELECT row_number() OVER () AS rid,
           vendor_id,
           vendor_name,
           vendor_city,
           vendor_state,
           vendor_contact_email,
           CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
           _rescued_data,
           source_file_name,
           landed_at
    FROM vendor_master
),
vm_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM vm_t),
vm_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT vm_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
vm_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'vendor_master' AND lower(trim(enabled)) = 'true'
),
vm_checks AS (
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
    FROM vm_t t CROSS JOIN vm_rules ru
    LEFT JOIN vm_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN vm_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
vm_judged AS (SELECT rid, bool_and(ok) AS ok FROM vm_checks GROUP BY rid),
vm_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM vm_t t LEFT JOIN vm_judged j USING (rid)),
vm_valid AS (SELECT * FROM vm_tagged WHERE valid),
c_ev AS (
    SELECT source_file_name, landed_at, payload.op AS op,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS r,
           payload.source.lsn AS lsn, payload.ts_ms AS ts_ms
    FROM customer_events
),
c_t AS (
    SELECT row_number() OVER () AS rid,
           r.customer_id::BIGINT AS customer_id,
           r.first_name AS first_name,
           r.last_name AS last_name,
           r.email AS email,
           r.phone AS phone,
           r.city AS city,
           r.state AS state,
           r.country AS country,
           r.created_at::BIGINT AS created_at_raw,
           r.updated_at::BIGINT AS updated_at_raw,
           make_timestamp(ts_ms * 1000) AS cdc_event_timestamp,
           op AS cdc_operation,
           coalesce(op = 'd', false) AS is_deleted,
           lsn AS cdc_lsn,
           source_file_name,
           landed_at
    FROM c_ev
),
c_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM c_t),
c_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT c_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
c_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'customers' AND lower(trim(enabled)) = 'true'
),
c_checks AS (
    SELECT t.rid, ru.column_name, ru.rule_type, ru.rule_value, CASE
        WHEN t.is_deleted AND ru.column_name <> 'customer_id' THEN true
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
    FROM c_t t CROSS JOIN c_rules ru
    LEFT JOIN c_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN c_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
c_judged AS (SELECT rid, bool_and(ok) AS ok FROM c_checks GROUP BY rid),
c_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM c_t t LEFT JOIN c_judged j USING (rid)),
c_valid AS (SELECT * FROM c_tagged WHERE valid),
o_ev AS (
    SELECT source_file_name, landed_at, payload.op AS op,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS r,
           payload.source.lsn AS lsn, payload.ts_ms AS ts_ms
    FROM order_events
),
o_t AS (
    SELECT row_number() OVER () AS rid,
           r.order_id::BIGINT AS order_id,
           r.customer_id::BIGINT AS customer_id,
           r.order_date::BIGINT AS order_date_raw,
           r.order_status AS order_status,
           TRY_CAST(round(TRY_CAST(r.total_amount::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS total_amount,
           r.city AS city,
           r.state AS state,
           r.updated_at::BIGINT AS updated_at_raw,
           op AS cdc_operation,
           coalesce(op = 'd', false) AS is_deleted,
           lsn AS cdc_lsn,
           source_file_name,
           landed_at
    FROM o_ev
),
o_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM o_t),
o_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT o_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
o_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'orders' AND lower(trim(enabled)) = 'true'
),
o_checks AS (
    SELECT t.rid, ru.column_name, ru.rule_type, ru.rule_value, CASE
        WHEN t.is_deleted AND ru.column_name <> 'order_id' THEN true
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
    FROM o_t t CROSS JOIN o_rules ru
    LEFT JOIN o_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN o_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
o_judged AS (SELECT rid, bool_and(ok) AS ok FROM o_checks GROUP BY rid),
o_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM o_t t LEFT JOIN o_judged j USING (rid)),
o_valid AS (SELECT * FROM o_tagged WHERE valid),
i_ev AS (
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
p_ev AS (
    SELECT source_file_name, landed_at, payload.op AS op,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS r,
           payload.source.lsn AS lsn, payload.ts_ms AS ts_ms
    FROM payment_events
),
p_t AS (
    SELECT row_number() OVER () AS rid,
           r.payment_id::BIGINT AS payment_id,
           r.order_id::BIGINT AS order_id,
           TRY_CAST(round(TRY_CAST(r.payment_amount::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS amount,
           r.payment_status AS payment_status,
           r.payment_method AS payment_method,
           r.transaction_id AS transaction_id,
           r.payment_date::BIGINT AS payment_date_raw,
           r.updated_at::BIGINT AS updated_at_raw,
           op AS cdc_operation,
           coalesce(op = 'd', false) AS is_deleted,
           lsn AS cdc_lsn,
           source_file_name,
           landed_at
    FROM p_ev
),
p_tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM p_t),
p_cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT p_tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
p_rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'payments' AND lower(trim(enabled)) = 'true'
),
p_checks AS (
    SELECT t.rid, ru.column_name, ru.rule_type, ru.rule_value, CASE
        WHEN t.is_deleted AND ru.column_name <> 'payment_id' THEN true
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
    FROM p_t t CROSS JOIN p_rules ru
    LEFT JOIN p_cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN p_cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
),
p_judged AS (SELECT rid, bool_and(ok) AS ok FROM p_checks GROUP BY rid),
p_tagged AS (SELECT t.*, coalesce(j.ok, true) AS valid FROM p_t t LEFT JOIN p_judged j USING (rid)),
p_valid AS (SELECT * FROM p_tagged WHERE valid)
SELECT 'product_catalog' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM pc_tagged
UNION ALL
SELECT 'inventory_snapshot' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM inv_tagged
UNION ALL
SELECT 'vendor_master' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM vm_tagged
UNION ALL
SELECT 'customers' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM c_tagged
UNION ALL
SELECT 'orders' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM o_tagged
UNION ALL
SELECT 'order_items' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM i_tagged
UNION ALL
SELECT 'payments' AS table_name, count(*)::BIGINT AS input_rows, count(*) FILTER (WHERE valid)::BIGINT AS valid_rows, count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_rows FROM p_tagged

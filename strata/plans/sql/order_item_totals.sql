-- Item rows, distinct items, units and gross value of order-item events
-- that pass every enabled order_items rule (delete events: key rules only).
WITH ev AS (
    SELECT source_file_name,
           payload.op AS op,
           CASE WHEN payload.op = 'd' THEN payload.before ELSE payload.after END AS r
    FROM order_item_events
),
t AS (
    SELECT row_number() OVER () AS rid,
           r.order_item_id::BIGINT AS order_item_id,
           r.order_id::BIGINT AS order_id,
           r.product_id::BIGINT AS product_id,
           r.quantity::BIGINT AS quantity,
           TRY_CAST(round(TRY_CAST(r.unit_price::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS unit_price,
           TRY_CAST(round(TRY_CAST(r.item_total::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS item_total,
           TRY_CAST(round(TRY_CAST(r.discount_amount::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS discount_amount,
           r.created_at AS created_at_raw,
           op AS cdc_operation,
           coalesce(op = 'd', false) AS is_deleted,
           source_file_name
    FROM ev
),
tv AS (SELECT rid, coalesce(COLUMNS(* EXCLUDE (rid))::VARCHAR, '<null>') FROM t),
cells AS (
    SELECT rid, column_name, nullif(val, '<null>') AS val
    FROM (UNPIVOT tv ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE val)
),
rules AS (
    SELECT DISTINCT column_name, rule_type, rule_value FROM quality_rules
    WHERE table_name = 'order_items' AND lower(trim(enabled)) = 'true'
),
judged AS (
    SELECT t.rid, bool_and(CASE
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
        END, false) END) AS ok
    FROM t CROSS JOIN rules ru
    LEFT JOIN cells c ON c.rid = t.rid AND c.column_name = ru.column_name
    LEFT JOIN cells o ON o.rid = t.rid AND o.column_name = ru.rule_value
    GROUP BY t.rid
),
valid AS (SELECT t.* FROM t LEFT JOIN judged j USING (rid) WHERE coalesce(j.ok, true))
SELECT count(*)::BIGINT AS item_rows,
       count(DISTINCT order_item_id)::BIGINT AS distinct_items,
       sum(quantity)::BIGINT AS units,
       round(sum(quantity * unit_price), 2)::DECIMAL(38,2) AS gross_value
FROM valid

-- Every valid item event with gross amount and current-version flag.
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
i_valid AS (SELECT * FROM i_tagged WHERE valid)
SELECT source_file_name, order_item_id, order_id, product_id, quantity, unit_price, discount_amount, item_total, TRY_CAST(quantity * unit_price AS DECIMAL(20,2)) AS gross_amount,
       cdc_operation, is_deleted, cdc_lsn,
       coalesce(cdc_lsn = max(cdc_lsn) OVER (PARTITION BY order_item_id), false) AS is_current
FROM i_valid

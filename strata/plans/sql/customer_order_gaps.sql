-- Per repeat customer: live orders, average and longest gap in days.
WITH o_ev AS (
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
o_live AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cdc_lsn DESC) AS rn
        FROM o_valid WHERE order_id IS NOT NULL
    ) WHERE rn = 1 AND NOT is_deleted
),
seq AS (
    SELECT customer_id, order_date_raw AS t,
           order_date_raw - lag(order_date_raw) OVER (PARTITION BY customer_id ORDER BY order_date_raw) AS gap
    FROM o_live WHERE customer_id IS NOT NULL AND order_date_raw IS NOT NULL
)
SELECT customer_id, count(*)::BIGINT AS orders,
       avg(gap) / 86400000000.0 AS avg_gap_days, max(gap) / 86400000000.0 AS max_gap_days
FROM seq GROUP BY customer_id HAVING count(*) >= 2

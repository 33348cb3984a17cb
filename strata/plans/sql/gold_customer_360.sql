-- Per customer with live orders: count, spend, first and last order, current attributes.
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
c_uniq AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, cdc_lsn ORDER BY source_file_name) AS rn
        FROM c_valid WHERE customer_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ) WHERE rn = 1
),
c_seq AS (
    SELECT *,
           lag(is_deleted) OVER w AS prev_deleted,
           lag(cdc_lsn) OVER w AS prev_lsn,
           lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(email) OVER w AS p3,
           lag(phone) OVER w AS p4, lag(city) OVER w AS p5, lag(state) OVER w AS p6, lag(country) OVER w AS p7
    FROM c_uniq WINDOW w AS (PARTITION BY customer_id ORDER BY cdc_lsn)
),
c_marks AS (
    SELECT *, NOT is_deleted AND (prev_lsn IS NULL OR prev_deleted
        OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2 OR email IS DISTINCT FROM p3
        OR phone IS DISTINCT FROM p4 OR city IS DISTINCT FROM p5 OR state IS DISTINCT FROM p6
        OR country IS DISTINCT FROM p7) AS opens
    FROM c_seq
),
c_bounds AS (
    SELECT *, lead(cdc_event_timestamp) OVER w AS next_ts,
           sum(opens::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM c_marks WHERE opens OR is_deleted
    WINDOW w AS (PARTITION BY customer_id ORDER BY cdc_lsn)
),
c_dim AS (
    SELECT customer_id, version::INT AS version, first_name, last_name, email, phone, city, state, country,
           cdc_event_timestamp AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current
    FROM c_bounds WHERE opens
),
agg AS (
    SELECT customer_id, count(*)::BIGINT AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_spend,
           min(make_timestamp(order_date_raw)) AS first_order_at, max(make_timestamp(order_date_raw)) AS last_order_at
    FROM o_live WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT a.*, d.first_name, d.last_name, d.email, d.city
FROM agg a LEFT JOIN (SELECT * FROM c_dim WHERE is_current) d USING (customer_id)

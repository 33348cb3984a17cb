-- Current customer state: per customer the highest-lsn valid event, unless it is a delete.
WITH c_ev AS (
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
c_live AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) AS rn
        FROM c_valid WHERE customer_id IS NOT NULL
    ) WHERE rn = 1 AND NOT is_deleted
)
SELECT customer_id, first_name, last_name, email, phone, city, state, country, cdc_lsn AS last_lsn FROM c_live

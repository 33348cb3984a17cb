-- Every valid payment event with payment date and current-version flag.
WITH p_ev AS (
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
SELECT source_file_name, payment_id, order_id, amount, payment_status, payment_method, make_timestamp(payment_date_raw) AS payment_date,
       cdc_operation, is_deleted, cdc_lsn,
       coalesce(cdc_lsn = max(cdc_lsn) OVER (PARTITION BY payment_id), false) AS is_current
FROM p_valid

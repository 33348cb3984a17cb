-- Per vendor id the valid row of the latest-landed snapshot file.
WITH vm_t AS (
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
vm_files AS (SELECT source_file_name, max(landed_at) AS file_landed FROM vendor_master GROUP BY source_file_name),
vm_dim AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY vendor_id ORDER BY f.file_landed DESC, v.source_file_name DESC) AS rn
        FROM vm_valid v JOIN vm_files f USING (source_file_name) WHERE vendor_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT vendor_id, vendor_name, vendor_city, vendor_state, vendor_contact_email, is_active FROM vm_dim

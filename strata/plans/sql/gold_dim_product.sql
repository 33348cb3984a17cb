-- Per product the valid catalog row of the latest-landed snapshot file.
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
pc_files AS (SELECT source_file_name, max(landed_at) AS file_landed FROM product_catalog GROUP BY source_file_name),
pc_dim AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (PARTITION BY product_id ORDER BY f.file_landed DESC, v.source_file_name DESC,
            v.product_name DESC NULLS LAST, v.category DESC NULLS LAST, v.brand DESC NULLS LAST, v.vendor_id DESC NULLS LAST, v.mrp DESC NULLS LAST, v.selling_price DESC NULLS LAST, v.is_active DESC NULLS LAST) AS rn
        FROM pc_valid v JOIN pc_files f USING (source_file_name) WHERE product_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT product_id, product_name, category, brand, vendor_id, mrp, selling_price, is_active,
       source_file_name AS last_seen_file FROM pc_dim

-- CSV rows whose content did not fit the header, per source and file.
SELECT 'product_catalog' AS source_system, source_file_name, product_id AS record_key, _rescued_data AS rescued_data
FROM product_catalog WHERE _rescued_data IS NOT NULL
UNION ALL
SELECT 'vendor_master', source_file_name, vendor_id, _rescued_data FROM vendor_master WHERE _rescued_data IS NOT NULL

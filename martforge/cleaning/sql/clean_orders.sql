-- uses: order_versions
SELECT * EXCLUDE (source_row, exported_at, is_update)
FROM order_versions
WHERE NOT is_update AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1

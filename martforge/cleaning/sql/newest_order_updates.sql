-- uses: order_versions
SELECT *, count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM order_versions
WHERE is_update AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, source_row DESC) = 1

WITH keyed(table_name, key_id, key_part, source_row, version) AS (
    SELECT 'raw_orders', order_id, '', source_row, dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_orders staged
    UNION ALL SELECT 'raw_customers', customer_id, '', source_row,
        dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_customers staged
    UNION ALL SELECT 'raw_products', product_id, '', source_row,
        dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_products staged
    UNION ALL SELECT 'raw_sellers', seller_id, '', source_row,
        dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_sellers staged
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id::VARCHAR, source_row,
        dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_order_items staged
    UNION ALL SELECT 'raw_payments', order_id, payment_sequential, source_row,
        dense_rank() OVER (ORDER BY struct_update(staged, source_row := 0))
    FROM raw_payments staged
)
SELECT table_name, key_id, key_part, count(*) AS copies, count(DISTINCT version) AS versions,
    min(source_row) AS first_source_row
FROM keyed
WHERE key_id IS NOT NULL AND key_part IS NOT NULL
GROUP BY table_name, key_id, key_part
HAVING count(*) > 1

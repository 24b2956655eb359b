-- uses: clean_customers, clean_sellers, clean_products, clean_order_items
WITH limits(table_name, names, size_limit) AS (VALUES
    ('clean_customers', ['customer_id', 'customer_unique_id'], 50),
    ('clean_customers', ['customer_city'], 100),
    ('clean_customers', ['customer_state'], 10),
    ('clean_customers', ['customer_city_state'], 120),
    ('clean_sellers', ['seller_id'], 50),
    ('clean_sellers', ['seller_city'], 100),
    ('clean_sellers', ['seller_state'], 10),
    ('clean_sellers', ['seller_city_state'], 120),
    ('clean_products', ['product_id'], 50),
    ('clean_products', ['product_category_name', 'product_category_name_english'], 100),
    ('clean_products', ['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'], 100000000),
    ('clean_order_items', ['order_id'], 50),
    ('clean_order_items', ['price', 'freight_value', 'total_item_value'], 100000000)
), sized AS (
    SELECT length(COLUMNS('.*_(id|city|state)$'))::DOUBLE AS '\0' FROM clean_customers
    UNION ALL BY NAME SELECT length(COLUMNS('.*_(id|city|state)$'))::DOUBLE AS '\0' FROM clean_sellers
    UNION ALL BY NAME SELECT length(COLUMNS('^product_(id|category.*)$'))::DOUBLE AS '\0', COLUMNS('_(g|cm)$')
    FROM clean_products
    UNION ALL BY NAME SELECT length(order_id)::DOUBLE AS order_id, price, freight_value, total_item_value
    FROM clean_order_items
)
SELECT table_name, column_name, size_limit::BIGINT AS size_limit, max(size) AS largest,
    count(*) FILTER (size > size_limit OR size = 1e8) AS violations
FROM (SELECT table_name, unnest(names) AS column_name, size_limit FROM limits)
LEFT JOIN (UNPIVOT sized ON COLUMNS(*) INTO NAME column_name VALUE size) USING (column_name)
GROUP BY ALL

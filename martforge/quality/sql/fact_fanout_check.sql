-- uses: text_forms
WITH category_names AS (
    SELECT lower(trimmed) AS name FROM raw_categories JOIN text_forms ON text = product_category_name
), left_rows(lookup, matches) AS (
    SELECT 'items_orders', (SELECT count(*) FROM raw_orders WHERE order_id = item.order_id) FROM raw_order_items item
    UNION ALL SELECT 'orders_customers', (SELECT count(*) FROM raw_customers WHERE customer_id = placed.customer_id)
    FROM raw_orders placed
    UNION ALL SELECT 'items_products', (SELECT count(*) FROM raw_products WHERE product_id = item.product_id)
    FROM raw_order_items item
    UNION ALL SELECT 'items_sellers', (SELECT count(*) FROM raw_sellers WHERE seller_id = item.seller_id)
    FROM raw_order_items item
    UNION ALL SELECT 'products_categories', (SELECT count(*) FROM category_names WHERE name = lower(trimmed))
    FROM raw_products LEFT JOIN text_forms ON text = product_category_name
    UNION ALL
    SELECT unnest(['items_orders', 'orders_customers', 'items_products', 'items_sellers', 'products_categories']), NULL
)
SELECT lookup, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    (coalesce(sum(matches), 0) + unmatched_rows)::BIGINT AS joined_rows,
    coalesce(max(matches), 0) AS max_matches, joined_rows = count(matches) AS keeps_row_count
FROM left_rows
GROUP BY lookup

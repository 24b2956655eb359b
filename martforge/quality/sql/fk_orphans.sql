-- uses: clean_order_items, clean_orders
WITH first_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1
), ordered AS (
    SELECT order_id, order_item_id, first_orders.customer_id,
        first_orders.order_purchase_timestamp AS purchase_text,
        first_orders.order_delivered_customer_date AS delivery_text,
        year(clean_orders.order_purchase_timestamp) AS purchase_year,
        year(clean_orders.order_delivered_customer_date) AS delivery_year
    FROM clean_order_items JOIN first_orders USING (order_id) JOIN clean_orders USING (order_id)
)
SELECT order_id, order_item_id, 'order' AS reference, order_id AS bad_value
FROM clean_order_items ANTI JOIN raw_orders USING (order_id)
UNION ALL SELECT order_id, order_item_id, 'product', product_id
FROM clean_order_items ANTI JOIN raw_products USING (product_id)
UNION ALL SELECT order_id, order_item_id, 'seller', seller_id
FROM clean_order_items ANTI JOIN raw_sellers USING (seller_id)
UNION ALL SELECT order_id, order_item_id, 'customer', customer_id
FROM ordered ANTI JOIN raw_customers USING (customer_id)
UNION ALL SELECT order_id, order_item_id, 'purchase_date', purchase_text
FROM ordered WHERE purchase_year IS NULL OR purchase_year NOT BETWEEN 2016 AND 2026
UNION ALL SELECT order_id, order_item_id, 'delivery_date', delivery_text
FROM ordered WHERE delivery_year NOT BETWEEN 2016 AND 2026

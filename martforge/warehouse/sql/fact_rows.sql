-- uses: clean_order_items, clean_orders, dim_customer, dim_product, dim_seller
-- The fact without its row number, which may be given in any order.
SELECT order_id, order_item_id, customer_key, product_key, seller_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INT AS purchase_date_key,
    strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivery_date_key,
    try_cast(COLUMNS('^(price|freight_value|total_item_value)$')::VARCHAR AS DECIMAL(10, 2)) AS '\0',
    days_to_deliver::DECIMAL(10, 1) AS days_to_deliver, delivered_on_time, has_timeline_issue
FROM clean_order_items
JOIN clean_orders USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
WHERE total_item_value < 1e8

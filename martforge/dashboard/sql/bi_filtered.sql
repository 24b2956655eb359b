-- uses: narrowed_sales
SELECT order_id, order_item_id, full_date, product_category_name_english, customer_state, seller_state,
    total_item_value, days_to_deliver, delivered_on_time
FROM narrowed_sales
WHERE in_seller_states

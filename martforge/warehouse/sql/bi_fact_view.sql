-- uses: sales
SELECT order_id, order_item_id, full_date, year, month_num, month_name, product_category_name_english,
    customer_state, customer_city_state, seller_state, seller_city_state, price, freight_value, total_item_value,
    days_to_deliver, delivered_on_time, delivery_date_key, has_timeline_issue
FROM sales

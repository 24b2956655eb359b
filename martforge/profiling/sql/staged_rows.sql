-- Every row of the nine staged tables, as a list of its text cells and a list of its numeric cells.
WITH lists(table_name, texts, numbers) AS (
    SELECT 'raw_customers', [customer_id, customer_unique_id, customer_city, customer_state],
        [customer_zip_code_prefix::DOUBLE]
    FROM raw_customers
    UNION ALL SELECT 'raw_geolocation', [geolocation_city, geolocation_state],
        [geolocation_zip_code_prefix, geolocation_lat, geolocation_lng]
    FROM raw_geolocation
    UNION ALL SELECT 'raw_order_items', [order_id, product_id, seller_id, shipping_limit_date],
        [order_item_id, price, freight_value]
    FROM raw_order_items
    UNION ALL SELECT 'raw_payments',
        [order_id, payment_sequential, payment_type, payment_installments, payment_value], []
    FROM raw_payments
    UNION ALL SELECT 'raw_reviews',
        [review_id, order_id, review_comment_title, review_comment_message, review_creation_date,
            review_answer_timestamp],
        [review_score]
    FROM raw_reviews
    UNION ALL SELECT 'raw_orders',
        [order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date],
        []
    FROM raw_orders
    UNION ALL SELECT 'raw_products', [product_id, product_category_name],
        [product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_name_lenght,
            product_description_lenght, product_photos_qty]
    FROM raw_products
    UNION ALL SELECT 'raw_sellers', [seller_id, seller_city, seller_state], [seller_zip_code_prefix] FROM raw_sellers
    UNION ALL SELECT 'raw_categories', [product_category_name, product_category_name_english], [] FROM raw_categories
)
SELECT row_number() OVER (ORDER BY table_name, texts, numbers) AS row_id, table_name, texts,
    list_transform(numbers, lambda number: if(isnan(number), NULL, number) + 0) AS numbers
FROM lists

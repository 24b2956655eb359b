-- Every business column of the nine staged tables, with its place in the lists of staged_rows.
WITH lists(table_name, texts, ints, doubles) AS (VALUES
    ('raw_customers', ['customer_id', 'customer_unique_id', 'customer_city', 'customer_state'],
        ['customer_zip_code_prefix'], []),
    ('raw_geolocation', ['geolocation_city', 'geolocation_state'], ['geolocation_zip_code_prefix'],
        ['geolocation_lat', 'geolocation_lng']),
    ('raw_order_items', ['order_id', 'product_id', 'seller_id', 'shipping_limit_date'], ['order_item_id'],
        ['price', 'freight_value']),
    ('raw_payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'],
        [], []),
    ('raw_reviews', ['review_id', 'order_id', 'review_comment_title', 'review_comment_message', 'review_creation_date',
        'review_answer_timestamp'], ['review_score'], []),
    ('raw_orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'], [], []),
    ('raw_products', ['product_id', 'product_category_name'], [],
        ['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm', 'product_name_lenght',
        'product_description_lenght', 'product_photos_qty']),
    ('raw_sellers', ['seller_id', 'seller_city', 'seller_state'], ['seller_zip_code_prefix'], []),
    ('raw_categories', ['product_category_name', 'product_category_name_english'], [], [])
)
SELECT table_name, unnest(texts) AS column_name, 'string' AS data_type, generate_subscripts(texts, 1) AS place
FROM lists
UNION ALL SELECT table_name, unnest(ints), 'int', generate_subscripts(ints, 1) FROM lists
UNION ALL SELECT table_name, unnest(doubles), 'double', len(ints) + generate_subscripts(doubles, 1) FROM lists

-- uses: parsed_payments, clean_orders, clean_customers, clean_products, clean_sellers
-- uses: clean_order_items, clean_payments, clean_reviews
WITH fates AS (
    SELECT 'raw_orders' AS table_name, if(order_id IS NULL, 'null_key', 'duplicate') AS step FROM raw_orders
    UNION ALL SELECT 'raw_customers', if(customer_id IS NULL, 'null_key', 'duplicate') FROM raw_customers
    UNION ALL SELECT 'raw_products', if(product_id IS NULL, 'null_key', 'duplicate') FROM raw_products
    UNION ALL SELECT 'raw_sellers', if(seller_id IS NULL, 'null_key', 'duplicate') FROM raw_sellers
    UNION ALL SELECT 'raw_reviews', 'duplicate' FROM raw_reviews
    UNION ALL SELECT 'raw_order_items', CASE
        WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
        WHEN freight_value IS NULL OR isnan(freight_value) OR freight_value < 0 THEN 'freight'
        WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
        ELSE 'duplicate' END
    FROM raw_order_items
    UNION ALL SELECT 'raw_payments', CASE
        WHEN payment_sequential IS NULL OR payment_installments IS NULL OR payment_value IS NULL THEN 'missing_number'
        WHEN payment_sequential <= 0 THEN 'sequence'
        WHEN payment_installments < 0 THEN 'installments'
        WHEN payment_value <= 0 THEN 'value'
        WHEN order_id IS NULL THEN 'null_key'
        ELSE 'duplicate' END
    FROM parsed_payments
), jobs(table_name, steps, kept) AS (
    SELECT 'raw_orders', ['null_key', 'duplicate'], count(*) FROM clean_orders
    UNION ALL SELECT 'raw_customers', ['null_key', 'duplicate'], count(*) FROM clean_customers
    UNION ALL SELECT 'raw_products', ['null_key', 'duplicate'], count(*) FROM clean_products
    UNION ALL SELECT 'raw_sellers', ['null_key', 'duplicate'], count(*) FROM clean_sellers
    UNION ALL SELECT 'raw_reviews', ['duplicate'], count(*) FROM clean_reviews
    UNION ALL SELECT 'raw_order_items', ['price', 'freight', 'null_key', 'duplicate'], count(*) FROM clean_order_items
    UNION ALL SELECT 'raw_payments', ['missing_number', 'sequence', 'installments', 'value', 'null_key', 'duplicate'],
        count(*)
    FROM clean_payments
), removals AS (
    SELECT table_name, step_no, step, kept,
        (SELECT count(*) FROM fates WHERE fates.table_name = listed.table_name AND fates.step = listed.step)
            - if(step = 'duplicate', kept, 0) AS rows_removed
    FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1)::INT AS step_no FROM jobs) listed
)
SELECT table_name, step_no, step,
    (kept + sum(rows_removed) OVER (PARTITION BY table_name ORDER BY step_no DESC))::BIGINT AS rows_in,
    rows_removed, rows_in - rows_removed AS rows_out
FROM removals

-- uses: clean_orders, clean_customers, clean_sellers, clean_products, clean_order_items, clean_reviews
-- Each count is named <column>:<rule>.
WITH counts AS (
    SELECT 'raw_orders' AS table_name, count(*) AS rows_checked, count(*) - count(order_id) AS "order_id:null_key"
    FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_payments' AS table_name, count(*) AS rows_checked, count(*) - count(order_id) AS "order_id:null_key"
    FROM raw_payments
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^order_.*')) AS '\0:null_key'
    FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS rows_checked,
        count(*) - count(customer_id) AS "customer_id:null_key"
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS rows_checked, count(*) - count(product_id) AS "product_id:null_key"
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, count(*) AS rows_checked, count(*) - count(seller_id) AS "seller_id:null_key"
    FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (days_to_deliver < 0) AS "days_to_deliver:range"
    FROM clean_orders
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('.*(unique_id|city|state)$')) AS '\0:null'
    FROM clean_customers
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('.*(city|state)$')) AS '\0:null'
    FROM clean_sellers
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(product|seller)_id$')) AS '\0:null',
        count(*) FILTER (total_item_value <= 0) AS "total_item_value:range"
    FROM clean_order_items
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS rows_checked, count(*) - count(COLUMNS('.*_(g|cm)$')) AS '\0:null',
        count(nullif(COLUMNS('.*_(lenght|qty)$') < 0, false)) AS '\0:range'
    FROM clean_products
    UNION ALL BY NAME
    SELECT 'raw_reviews' AS table_name, count(*) AS rows_checked,
        count(*) - count(COLUMNS('.*_(id|score)$')) AS '\0:null',
        count(*) FILTER (review_score NOT BETWEEN 1 AND 5) AS "review_score:range"
    FROM clean_reviews
)
SELECT table_name, split_part(name, ':', 1) AS column_name, split_part(name, ':', 2) AS rule, rows_checked, violations
FROM (UNPIVOT counts ON COLUMNS(':') INTO NAME name VALUE violations)

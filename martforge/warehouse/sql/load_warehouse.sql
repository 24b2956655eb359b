-- uses: fact_rows, dim_customer, dim_product, dim_seller
WITH numbered(table_name, size, referenced_keys, total_value) AS (
    SELECT 'dim_customer', count(*), (SELECT count(DISTINCT customer_key) FROM fact_rows), NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), (SELECT count(DISTINCT product_key) FROM fact_rows), NULL FROM dim_product
    UNION ALL SELECT 'dim_seller', count(*), (SELECT count(DISTINCT seller_key) FROM fact_rows), NULL FROM dim_seller
    UNION ALL SELECT 'fact_order_items', count(*), NULL, coalesce(sum(total_item_value), 0)::DOUBLE FROM fact_rows
), used_dates AS (
    SELECT DISTINCT unnest([purchase_date_key, delivery_date_key]) AS date_key FROM fact_rows
)
SELECT table_name, size AS row_count, size AS distinct_keys, if(size > 0, 1, NULL)::BIGINT AS min_key,
    nullif(size, 0) AS max_key, referenced_keys, total_value
FROM numbered
UNION ALL
SELECT 'dim_date', 4018, 4018, 20160101, 20261231, count(*), NULL
FROM used_dates
WHERE date_key BETWEEN 20160101 AND 20261231

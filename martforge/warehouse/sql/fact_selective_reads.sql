-- uses: fact_rows
WITH matches AS (
    SELECT order_id, total_item_value, unnest([
        if(purchase_date_key BETWEEN 20221101 AND 20221130, 'purchase_date_key', NULL),
        if(delivery_date_key BETWEEN 20230101 AND 20230107, 'delivery_date_key', NULL),
        if(customer_key = min(customer_key) OVER (), 'customer_key', NULL),
        if(product_key = min(product_key) OVER (), 'product_key', NULL),
        if(seller_key = min(seller_key) OVER (), 'seller_key', NULL),
        if(order_id = min(order_id) OVER (), 'order_id', NULL)]) AS read_by
    FROM fact_rows
), reads AS (
    SELECT unnest(['purchase_date_key', 'delivery_date_key', 'customer_key', 'product_key', 'seller_key', 'order_id'])
        AS read_by
)
SELECT read_by, count(order_id) AS item_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(total_item_value), 0)::DOUBLE AS revenue
FROM reads LEFT JOIN matches USING (read_by)
GROUP BY read_by

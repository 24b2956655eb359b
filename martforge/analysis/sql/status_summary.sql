-- uses: sales
SELECT order_status,
    if(delivery_date_key IS NULL, 'undelivered', if(delivered_on_time, 'on_time', 'late')) AS delivery_status,
    count(DISTINCT order_id) AS order_count, count(*) AS item_count, sum(total_item_value)::DOUBLE AS total_revenue
FROM sales
WHERE order_status IS NOT NULL
GROUP BY order_status, delivery_status

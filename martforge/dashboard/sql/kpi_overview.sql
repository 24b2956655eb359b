-- uses: sales
SELECT coalesce(sum(total_item_value), 0)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    coalesce(total_revenue / nullif(total_orders, 0), 0) AS avg_order_value,
    count(delivery_date_key) AS delivered_items,
    total_items - delivered_items AS undelivered_items,
    avg(days_to_deliver) AS avg_days_to_deliver,
    coalesce(100 * avg(delivered_on_time::INT) FILTER (delivery_date_key IS NOT NULL), 0) AS on_time_rate
FROM sales

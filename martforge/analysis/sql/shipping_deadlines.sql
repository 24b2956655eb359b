-- uses: clean_order_items, clean_orders
WITH delays AS (
    SELECT seller_id, epoch(order_delivered_carrier_date) - epoch(shipping_limit_date) AS seconds
    FROM clean_order_items JOIN clean_orders USING (order_id)
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS item_count, count(seconds) AS measured_items, count(*) FILTER (seconds > 0) AS late_items,
    100 * late_items / nullif(measured_items, 0) AS late_pct, avg(seconds) FILTER (seconds > 0) / 86400 AS avg_days_late
FROM delays
GROUP BY seller_id

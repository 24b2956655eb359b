-- uses: fact_rows, orders_upsert
WITH merged AS (
    SELECT order_id, strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivery_date_key,
        days_to_deliver::DECIMAL(10, 1) AS days_to_deliver, delivered_on_time
    FROM orders_upsert
)
SELECT order_id, order_item_id, merged.delivery_date_key, merged.days_to_deliver, merged.delivered_on_time,
    merged.delivery_date_key IS DISTINCT FROM fact_rows.delivery_date_key
        OR merged.days_to_deliver IS DISTINCT FROM fact_rows.days_to_deliver
        OR merged.delivered_on_time <> fact_rows.delivered_on_time AS changed
FROM fact_rows JOIN merged USING (order_id)

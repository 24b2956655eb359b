-- uses: newest_order_updates
SELECT order_id, exported_at, order_status, order_delivered_customer_date AS delivered_at, delivered_on_time, rows_seen
FROM newest_order_updates

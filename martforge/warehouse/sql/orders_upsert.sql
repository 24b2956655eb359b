-- uses: clean_orders, newest_order_updates
WITH merged AS (
    SELECT *, 'base' AS origin FROM clean_orders ANTI JOIN newest_order_updates USING (order_id)
    UNION ALL BY NAME
    SELECT *, if(order_id IN (SELECT order_id FROM clean_orders), 'updated', 'inserted') AS origin
    FROM newest_order_updates
)
SELECT order_id, customer_id, order_status, COLUMNS('^order_.*_(timestamp|at|date)$'),
    days_to_deliver, delivered_on_time, origin
FROM merged

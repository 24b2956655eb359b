-- uses: fact_rows, clean_orders, dim_customer, dim_product, dim_seller
-- The fact rows that match all four dimensions, with every attribute.
SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month_num, monthname(full_date) AS month_name
FROM fact_rows
JOIN (SELECT order_id, order_status, order_purchase_timestamp::DATE AS full_date FROM clean_orders) USING (order_id)
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_seller USING (seller_key)
WHERE purchase_date_key BETWEEN 20160101 AND 20261231

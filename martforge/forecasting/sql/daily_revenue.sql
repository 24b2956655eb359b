-- uses: sales, sales_days
SELECT full_date, coalesce(sum(total_item_value), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
    count(order_id) AS item_count
FROM sales_days LEFT JOIN sales USING (full_date)
GROUP BY full_date

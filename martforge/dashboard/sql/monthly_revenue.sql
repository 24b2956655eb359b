-- uses: sales
SELECT year, month_num, month_name, month_name[:3] || ' ' || year AS month_label,
    sum(total_item_value)::DOUBLE AS monthly_revenue, count(DISTINCT order_id) AS order_count,
    avg(total_item_value) AS avg_item_value
FROM sales
GROUP BY year, month_num, month_name

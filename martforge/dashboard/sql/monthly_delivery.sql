-- uses: sales
SELECT year, month_num, month_name[:3] || ' ' || year AS month_label, count(*) AS delivered_items,
    100 * avg(delivered_on_time::INT) AS on_time_delivery_rate
FROM sales
WHERE delivery_date_key IS NOT NULL
GROUP BY year, month_num, month_name

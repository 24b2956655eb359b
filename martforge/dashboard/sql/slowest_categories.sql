-- uses: sales
SELECT product_category_name_english, count(*) AS item_count, avg(days_to_deliver) AS avg_days_to_deliver,
    100 * avg(delivered_on_time::INT) AS on_time_delivery_rate,
    row_number() OVER (ORDER BY sum(days_to_deliver * 10)::DOUBLE / count(*) DESC, product_category_name_english)::INT
        AS position
FROM sales
WHERE delivery_date_key IS NOT NULL
GROUP BY product_category_name_english
HAVING count(*) >= 100

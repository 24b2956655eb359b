-- uses: sales
SELECT year, quarter(full_date)::INT AS quarter, 'Q' || quarter(full_date) || ' ' || year AS quarter_name,
    isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend,
    count(DISTINCT full_date) AS selling_days, sum(total_item_value)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS order_count, count(*) AS item_count
FROM sales
GROUP BY ALL

-- uses: fact_rows
WITH sold AS (
    SELECT * FROM fact_rows
    WHERE customer_key + product_key + seller_key IS NOT NULL AND purchase_date_key BETWEEN 20160101 AND 20991231
), days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date
    FROM generate_series(DATE '2016-01-01', DATE '2099-12-31', INTERVAL 1 DAY) AS span(day)
)
SELECT date_key, full_date, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
    'Q' || quarter(full_date) || ' ' || year(full_date) AS quarter_name,
    month(full_date)::INT AS month_num, monthname(full_date) AS month_name, week(full_date)::INT AS week_of_year,
    isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend,
    false AS is_holiday, coalesce(items, 0) AS item_count, coalesce(amount, 0)::DOUBLE AS revenue,
    coalesce(deliveries, 0) AS delivered_items
FROM days
LEFT JOIN (
    SELECT purchase_date_key AS date_key, count(*) AS items, sum(total_item_value) AS amount FROM sold GROUP BY ALL
) USING (date_key)
LEFT JOIN (SELECT delivery_date_key AS date_key, count(*) AS deliveries FROM sold GROUP BY ALL) USING (date_key)

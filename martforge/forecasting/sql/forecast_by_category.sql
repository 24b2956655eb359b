-- uses: sales, sales_days
WITH amounts AS (
    SELECT product_category_name_english AS category, full_date, total_item_value AS amount FROM sales
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT product_category_name_english) FROM sales)), full_date, 0 FROM sales_days
), series AS (
    SELECT category, day, full_date, sum(amount)::DOUBLE AS revenue
    FROM amounts JOIN sales_days USING (full_date)
    GROUP BY ALL
), lines AS (
    SELECT category, if(count(*) > 1, regr_slope(revenue, day), 0) AS slope, avg(revenue) - slope * avg(day) AS level,
        max(day) AS last_day, max(full_date) AS last_date
    FROM series
    GROUP BY category
), effects AS (
    SELECT category, isodow(full_date) AS weekday, avg(revenue - level - slope * day) AS effect
    FROM series JOIN lines USING (category)
    GROUP BY ALL
), ahead AS (
    SELECT category, last_date + step::INT AS forecast_date, isodow(forecast_date) AS weekday,
        level + slope * (last_day + step) AS trend
    FROM (SELECT *, unnest(range(1, 91)) AS step FROM lines)
)
SELECT category AS product_category_name_english, forecast_date, trend, coalesce(effect, 0) AS weekday_effect,
    trend + weekday_effect AS forecast
FROM ahead LEFT JOIN effects USING (category, weekday)

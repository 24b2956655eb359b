-- uses: sales, sales_days
WITH amounts(scope, state, full_date, amount) AS (
    SELECT 'total', '', full_date, total_item_value FROM sales
    UNION ALL SELECT 'total', '', full_date, 0 FROM sales_days
    UNION ALL SELECT 'state', customer_state, full_date, total_item_value FROM sales
    UNION ALL SELECT 'state', unnest((SELECT list(DISTINCT customer_state) FROM sales)), full_date, 0 FROM sales_days
), series AS (
    SELECT scope, state, day, day % 7 AS weekday, day >= days - 90 AS is_held_out, sum(amount)::DOUBLE AS revenue
    FROM amounts JOIN sales_days USING (full_date)
    WHERE state IS NOT NULL AND days >= 90 + 14
    GROUP BY ALL
), lines AS (
    SELECT scope, state, regr_slope(revenue, day) AS slope, regr_intercept(revenue, day) AS level
    FROM series
    WHERE NOT is_held_out
    GROUP BY ALL
), errors AS (
    SELECT *, revenue - level - slope * day AS residual,
        abs(residual - avg(residual) FILTER (NOT is_held_out) OVER (PARTITION BY scope, state, weekday)) AS miss
    FROM series JOIN lines USING (scope, state)
)
SELECT scope, state, avg(miss) AS mae, avg(100 * miss / nullif(revenue, 0)) AS mape,
    count(nullif(revenue, 0))::INT AS mape_days
FROM errors
WHERE is_held_out
GROUP BY scope, state

-- uses: sales
SELECT coalesce(month, 'all') AS period, count(*) AS item_count,
    count(*) FILTER (freight_value = 0) AS free_freight_items,
    coalesce(sum(price), 0)::DOUBLE AS total_price, coalesce(sum(freight_value), 0)::DOUBLE AS total_freight,
    coalesce(sum(total_item_value), 0)::DOUBLE AS total_revenue,
    100 * total_freight / nullif(total_revenue, 0) AS freight_pct
FROM (SELECT *, strftime(full_date, '%Y-%m') AS month FROM sales)
GROUP BY ROLLUP (month)

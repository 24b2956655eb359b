-- uses: sales
SELECT seller_state, sum(total_item_value)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count,
    row_number() OVER (ORDER BY sum(total_item_value) DESC, seller_state)::INT AS position
FROM sales
WHERE seller_state IS NOT NULL
GROUP BY seller_state

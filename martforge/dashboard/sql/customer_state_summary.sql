-- uses: sales
SELECT customer_state, sum(total_item_value)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count,
    row_number() OVER (ORDER BY sum(total_item_value) DESC, customer_state)::INT AS position
FROM sales
WHERE customer_state IS NOT NULL
GROUP BY customer_state

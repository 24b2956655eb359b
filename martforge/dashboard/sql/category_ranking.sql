-- uses: sales
WITH categories AS (
    SELECT product_category_name_english, sum(total_item_value) AS revenue, count(DISTINCT order_id) AS order_count,
        count(*) AS item_count
    FROM sales
    GROUP BY product_category_name_english
)
SELECT product_category_name_english, revenue::DOUBLE AS total_revenue, order_count, item_count,
    revenue::DOUBLE / item_count AS avg_item_value,
    rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
    rank() OVER (ORDER BY order_count DESC)::INT AS order_rank,
    rank() OVER (ORDER BY item_count DESC)::INT AS item_rank,
    (SELECT 1 + count(*) FROM categories other
        WHERE other.revenue * own.item_count > own.revenue * other.item_count)::INT AS avg_value_rank
FROM categories own

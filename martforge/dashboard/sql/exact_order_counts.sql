-- uses: sales
-- What the order sketches estimate.
WITH known AS (SELECT *, product_category_name_english AS category FROM sales WHERE seller_state IS NOT NULL)
SELECT concat_ws(',', if(grouping(known.year) = 0, 'year', NULL), if(grouping(known.category) = 0, 'category', NULL),
        if(grouping(known.seller_state) = 0, 'seller_state', NULL)) AS grouped_by,
    coalesce(known.year, 0) AS year, coalesce(known.category, '') AS category,
    coalesce(known.seller_state, '') AS seller_state,
    sum(total_item_value)::DOUBLE AS revenue, count(*) AS item_count, count(DISTINCT order_id) AS order_count
FROM known
GROUP BY CUBE (known.year, known.category, known.seller_state)
HAVING count(*) > 0

-- uses: sales
SELECT row_number() OVER (ORDER BY sum(total_item_value) DESC, product_category_name_english)::INT AS position,
    product_category_name_english, sum(total_item_value)::DOUBLE AS total_revenue
FROM sales
GROUP BY product_category_name_english
QUALIFY position <= 10

-- uses: clean_products
SELECT row_number() OVER (ORDER BY product_id) AS product_key,
    product_id, product_category_name, product_category_name_english,
    list_filter([try_cast(COLUMNS('^product_.*_(g|cm)$')::VARCHAR AS DECIMAL(18, 2))],
        lambda size: size < 100000000)[1]::DECIMAL(10, 2) AS '\0',
    has_product_metadata
FROM clean_products

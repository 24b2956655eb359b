-- uses: text_forms
WITH translations AS (
    SELECT lower(trimmed) AS category, first(product_category_name_english ORDER BY source_row) AS english
    FROM raw_categories JOIN text_forms ON text = product_category_name
    GROUP BY category
), kept AS (
    SELECT product_id, coalesce(lower(trimmed), 'unknown') AS category,
        product_category_name IS NULL AS is_product_category_missing,
        list_filter([COLUMNS('^product_.*_(g|cm|lenght|qty)$')], lambda number: NOT isnan(number))[1] AS '\0'
    FROM raw_products LEFT JOIN text_forms ON text = product_category_name
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_row) = 1
), measured AS (
    SELECT *,
        if(product_weight_g > 0, product_weight_g, NULL) AS weight,
        if(product_length_cm > 0, product_length_cm, NULL) AS length,
        if(product_height_cm > 0, product_height_cm, NULL) AS height,
        if(product_width_cm > 0, product_width_cm, NULL) AS width
    FROM kept
)
SELECT product_id, category AS product_category_name,
    coalesce(product_name_lenght, 0) AS product_name_lenght,
    coalesce(product_description_lenght, 0) AS product_description_lenght,
    coalesce(product_photos_qty, 0) AS product_photos_qty,
    coalesce(weight, median(weight) OVER peers, median(weight) OVER ()) AS product_weight_g,
    coalesce(length, median(length) OVER peers, median(length) OVER ()) AS product_length_cm,
    coalesce(height, median(height) OVER peers, median(height) OVER ()) AS product_height_cm,
    coalesce(width, median(width) OVER peers, median(width) OVER ()) AS product_width_cm,
    is_product_category_missing,
    coalesce(english, 'unknown') AS product_category_name_english,
    product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NULL
        AS had_missing_physical_dimension,
    coalesce(greatest(product_name_lenght, product_description_lenght, product_photos_qty) > 0, false)
        AS has_product_metadata
FROM measured LEFT JOIN translations USING (category)
WINDOW peers AS (PARTITION BY category)

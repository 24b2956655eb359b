WITH shown AS (
    SELECT source_row, product_id, product_category_name,
        if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
        if(isnan(product_length_cm), NULL, product_length_cm) AS product_length_cm,
        if(isnan(product_height_cm), NULL, product_height_cm) AS product_height_cm,
        if(isnan(product_width_cm), NULL, product_width_cm) AS product_width_cm
    FROM raw_products
), contests AS (
    SELECT *, unnest(['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']) AS measure,
        unnest([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) AS size
    FROM shown
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY size DESC, source_row)::INT AS position,
    * EXCLUDE (measure, size),
    product_category_name IS NULL OR product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NULL
        AS is_incomplete
FROM contests
WHERE size IS NOT NULL
QUALIFY position <= 10

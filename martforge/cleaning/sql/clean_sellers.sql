-- uses: text_forms
SELECT seller_id, seller_zip_code_prefix,
    city.titled AS seller_city, upper(state.trimmed) AS seller_state,
    city.titled || ', ' || upper(state.trimmed) AS seller_city_state
FROM raw_sellers
LEFT JOIN text_forms city ON city.text = raw_sellers.seller_city
LEFT JOIN text_forms state ON state.text = raw_sellers.seller_state
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY source_row) = 1

-- uses: text_forms
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
    city.titled AS customer_city, upper(state.trimmed) AS customer_state,
    city.titled || ', ' || upper(state.trimmed) AS customer_city_state
FROM raw_customers
LEFT JOIN text_forms city ON city.text = raw_customers.customer_city
LEFT JOIN text_forms state ON state.text = raw_customers.customer_state
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) = 1

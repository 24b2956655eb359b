-- uses: narrowed_sales
WITH choices(filter_name, option_value) AS (
    SELECT 'min_date', min(full_date)::VARCHAR FROM narrowed_sales
    UNION SELECT 'max_date', max(full_date)::VARCHAR FROM narrowed_sales
    UNION SELECT 'year', year::VARCHAR FROM narrowed_sales WHERE in_dates
    UNION SELECT 'category', product_category_name_english FROM narrowed_sales WHERE in_dates
    UNION SELECT 'customer_state', customer_state FROM narrowed_sales WHERE in_categories
    UNION SELECT 'seller_state', seller_state FROM narrowed_sales WHERE in_customer_states
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS position
FROM choices
WHERE option_value IS NOT NULL

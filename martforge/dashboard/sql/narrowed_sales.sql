-- uses: sales
-- Every sale, and how far it gets through the filters of the narrow selection.
SELECT *,
    full_date BETWEEN DATE '2022-03-01' AND DATE '2023-09-30' AS in_dates,
    in_dates AND product_category_name_english
        IN ('garden_lamps', 'kitchen_textiles', 'studio_gadgets', 'camping_storage', 'unknown') AS in_categories,
    in_categories AND customer_state IN ('VO', 'KE', 'ZU', 'LI', 'TA') AS in_customer_states,
    in_customer_states AND seller_state IN ('VO', 'KE', 'ZU', 'QR') AS in_seller_states
FROM sales

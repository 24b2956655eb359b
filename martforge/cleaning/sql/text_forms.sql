-- Every name, label and comment in staging beside its trimmed and its title-cased form.
WITH texts AS (
    SELECT unnest([customer_city, customer_state]) AS text FROM raw_customers
    UNION SELECT unnest([seller_city, seller_state]) FROM raw_sellers
    UNION SELECT unnest([review_comment_title, review_comment_message]) FROM raw_reviews
    UNION SELECT product_category_name FROM raw_products
    UNION SELECT product_category_name FROM raw_categories
    UNION SELECT payment_type FROM raw_payments
), stripped AS (
    SELECT text, regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM texts
    WHERE text IS NOT NULL
)
SELECT text, trimmed,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(trimmed, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS titled
FROM stripped

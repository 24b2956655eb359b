WITH kept AS (
    SELECT *, (price + freight_value) * 100 AS cents, try_cast(shipping_limit_date AS TIMESTAMP) AS deadline
    FROM raw_order_items
    WHERE price > 0 AND freight_value >= 0 AND NOT isnan(price) AND NOT isnan(freight_value)
        AND order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY source_row) = 1
)
SELECT order_id, order_item_id, product_id, seller_id,
    if(length(shipping_limit_date) = 19 AND deadline::VARCHAR = shipping_limit_date, deadline, NULL)
        AS shipping_limit_date,
    price, freight_value,
    if(cents - floor(cents) = 0.5, 2 * round(cents / 2), round(cents)) / 100 AS total_item_value
FROM kept

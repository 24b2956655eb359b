-- uses: sales, payment_summary
WITH selected AS (
    SELECT *, strftime(full_date, '%b %Y') AS month, product_category_name_english AS category
    FROM sales
    WHERE full_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
        AND customer_state IS NOT NULL AND seller_state IS NOT NULL
)
SELECT CASE 0 WHEN grouping(month) THEN 'month' WHEN grouping(category) THEN 'category'
        WHEN grouping(customer_state) THEN 'customer_state' WHEN grouping(seller_state) THEN 'seller_state'
        ELSE 'total' END AS section,
    coalesce(month, category, customer_state, seller_state, 'all') AS label,
    coalesce(sum(total_item_value), 0)::DOUBLE AS amount, count(DISTINCT order_id) AS order_count,
    count(*) AS row_count, count(delivery_date_key) AS delivered_items, avg(days_to_deliver) AS avg_days_to_deliver,
    100 * avg(delivered_on_time::INT) FILTER (delivery_date_key IS NOT NULL) AS on_time_rate
FROM selected
GROUP BY GROUPING SETS ((), (month), (category), (customer_state), (seller_state))
UNION ALL
SELECT 'payment_type', payment_type, total_payment_value, order_count, payment_records, NULL, NULL, NULL
FROM payment_summary

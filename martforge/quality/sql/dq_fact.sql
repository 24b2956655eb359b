-- uses: clean_order_items, clean_orders, fact_rows
WITH counts AS (
    SELECT count(*) AS rows_checked, count(*) - count(clean_orders.order_id) AS unknown_order,
        count(*) FILTER (total_item_value >= 1e8) AS value_too_large
    FROM clean_order_items LEFT JOIN clean_orders USING (order_id)
    UNION ALL BY NAME
    SELECT count(*) AS rows_checked,
        count(*) - count(COLUMNS('^(customer|product|seller|purchase_date)_key$')) AS 'null_\0',
        count(*) FILTER (purchase_date_key // 10000 NOT BETWEEN 2016 AND 2026) AS purchase_date_orphan,
        count(*) FILTER (delivery_date_key // 10000 NOT BETWEEN 2016 AND 2026) AS delivery_date_orphan,
        count(*) FILTER (price <= 0) AS price_not_positive,
        count(*) FILTER (total_item_value <= 0) AS total_not_positive
    FROM fact_rows
)
SELECT rule, rows_checked, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule VALUE violations)

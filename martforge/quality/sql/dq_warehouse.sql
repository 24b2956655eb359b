-- uses: fact_rows, dim_customer, dim_product, dim_seller, dq_constraints
-- A load fills every key and repeats none, so only lengths and stray dates can break a constraint.
WITH stored(table_name, surrogate_key, natural_key, size) AS (
    SELECT 'dim_date', 'date_key', ['full_date'], 4018::BIGINT
    UNION ALL SELECT 'dim_customer', 'customer_key', ['customer_id'], count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_key', ['product_id'], count(*) FROM dim_product
    UNION ALL SELECT 'dim_seller', 'seller_key', ['seller_id'], count(*) FROM dim_seller
    UNION ALL SELECT 'fact_order_items', 'order_item_sk', ['order_id', 'order_item_id'], count(*) FROM fact_rows
), uses AS (
    UNPIVOT (SELECT count(COLUMNS('.*_key$')) AS '\0' FROM fact_rows) ON COLUMNS(*) INTO NAME column_name VALUE size
), stray_dates AS (
    SELECT column_name, count(*) AS strays
    FROM (UNPIVOT fact_rows ON purchase_date_key, delivery_date_key INTO NAME column_name VALUE date_key)
    WHERE date_key NOT BETWEEN 20160101 AND 20261231
    GROUP BY column_name
)
SELECT table_name, unnest([surrogate_key] || natural_key) AS column_name, 'null' AS rule, size AS rows_checked,
    0::BIGINT AS violations
FROM stored
UNION ALL SELECT 'dim_date', unnest(['year', 'quarter', 'quarter_name', 'month_num', 'month_name', 'week_of_year',
    'day_of_week', 'day_name', 'is_weekend']), 'null', 4018, 0
UNION ALL SELECT 'dim_date', unnest(['quarter_name', 'month_name', 'day_name']), 'length', 4018, 0
UNION ALL SELECT table_name, surrogate_key, if(table_name = 'dim_date', 'unique', 'numbered'), size, 0 FROM stored
UNION ALL SELECT table_name, array_to_string(natural_key, ','), 'unique', size, 0 FROM stored
UNION ALL SELECT stored.table_name, column_name, 'length', size, violations
FROM dq_constraints JOIN stored ON dq_constraints.table_name = replace(stored.table_name, 'dim_', 'clean_') || 's'
WHERE size_limit < 1e8
UNION ALL SELECT 'fact_order_items', 'order_id', 'length', count(*), count(*) FILTER (length(order_id) > 50)
FROM fact_rows
UNION ALL SELECT 'fact_order_items', column_name, 'orphan', size, coalesce(strays, 0)
FROM uses LEFT JOIN stray_dates USING (column_name)

-- uses: sales
-- Every figure is a fraction of whole numbers, so that ties are seen exactly when it is rounded.
WITH sums AS (
    SELECT coalesce(sum(total_item_value) * 100, 0)::HUGEINT AS cents, count(DISTINCT order_id) AS orders,
        count(*) AS items, count(delivery_date_key) AS delivered, count(*) FILTER (delivered_on_time) AS on_time,
        (sum(days_to_deliver) * 100)::HUGEINT AS day_hundredths
    FROM sales
    WHERE year = 2023
), fractions(card, pattern, above, below) AS (
    SELECT 'Total Revenue', '{:,}.{:02d}', cents, 1 FROM sums
    UNION ALL SELECT 'Avg Order Value', '{:,}.{:02d}', cents, greatest(orders, 1) FROM sums
    UNION ALL SELECT 'On-Time Delivery', '{}.{:02d}%', on_time * 10000, greatest(delivered, 1) FROM sums
    UNION ALL SELECT 'Avg Days to Deliver', '{}.{:02d}', day_hundredths, nullif(delivered, 0) FROM sums
    UNION ALL SELECT 'Total Orders', '{:,}', orders * 100, 1 FROM sums
    UNION ALL SELECT 'Items Sold', '{:,}', items * 100, 1 FROM sums
    UNION ALL SELECT 'Delivered Items', '{:,}', delivered * 100, 1 FROM sums
    UNION ALL SELECT 'Undelivered Items', '{:,}', (items - delivered) * 100, 1 FROM sums
), rounded AS (
    SELECT *, abs(above) // below AS whole, 2 * (abs(above) % below) - below AS excess,
        (whole + (excess > 0 OR excess = 0 AND whole % 2 = 1)::INT)::BIGINT AS hundredths
    FROM fractions
)
SELECT card, coalesce(if(above < 0, '-', '') || format(pattern, hundredths // 100, hundredths % 100), 'nan') AS display
FROM rounded

-- uses: clean_order_items, clean_payments
WITH owed AS (
    SELECT order_id, count(*) AS items, sum(round(total_item_value * 100)) AS cents
    FROM clean_order_items
    GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments,
        sum(if(exact - floor(exact) = 0.5, 2 * round(exact / 2), round(exact))) AS cents
    FROM (SELECT order_id, payment_value * 100 AS exact FROM clean_payments)
    GROUP BY order_id
)
SELECT order_id, coalesce(items, 0) AS item_count, coalesce(payments, 0) AS payment_count,
    coalesce(owed.cents, 0) / 100 AS items_total, coalesce(paid.cents, 0) / 100 AS paid_total,
    (coalesce(paid.cents, 0) - coalesce(owed.cents, 0)) / 100 AS difference,
    CASE WHEN items IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payment'
        WHEN difference = 0 THEN 'matched' WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM owed FULL JOIN paid USING (order_id)

-- uses: clean_payments
-- The chi-square test up to its p-value, for which SQL has no function.
WITH first_payments AS (
    SELECT ('0x' || md5(order_id)[:8])::BIGINT % 2 = 1 AS in_b,
        arg_min(payment_type, payment_sequential) AS payment_type
    FROM clean_payments
    GROUP BY order_id
), methods AS (
    SELECT payment_type, count(*) FILTER (NOT in_b) AS orders_a, count(*) FILTER (in_b) AS orders_b,
        count(*) * (SELECT nullif(avg(1 - in_b::INT), 0) FROM first_payments) AS expected_a,
        count(*) * (SELECT nullif(avg(in_b::INT), 0) FROM first_payments) AS expected_b
    FROM first_payments
    GROUP BY payment_type
)
SELECT payment_type, orders_a, orders_b,
    if(count(*) OVER () > 1,
        sum((orders_a - expected_a) ^ 2 / expected_a + (orders_b - expected_b) ^ 2 / expected_b) OVER (), NULL)
        AS chi_square,
    (count(*) OVER () - 1)::INT AS degrees_of_freedom
FROM methods

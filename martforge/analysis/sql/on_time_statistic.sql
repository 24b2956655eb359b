-- uses: clean_orders
-- The two-proportion test up to its p-value, for which SQL has no function.
WITH arms AS (
    SELECT count(*) FILTER (NOT in_b) AS n_a, count(*) FILTER (in_b) AS n_b,
        count(*) FILTER (delivered_on_time AND NOT in_b) AS on_time_a,
        count(*) FILTER (delivered_on_time AND in_b) AS on_time_b,
        on_time_a / nullif(n_a, 0) AS rate_a, on_time_b / nullif(n_b, 0) AS rate_b,
        avg(delivered_on_time::INT) AS pooled
    FROM (SELECT *, ('0x' || md5(order_id)[:8])::BIGINT % 2 = 1 AS in_b FROM clean_orders)
    WHERE is_delivered_to_customer
)
SELECT * EXCLUDE (pooled),
    (rate_b - rate_a) / sqrt(nullif(pooled * (1 - pooled), 0) * (1 / nullif(n_a, 0) + 1 / nullif(n_b, 0))) AS z_stat
FROM arms

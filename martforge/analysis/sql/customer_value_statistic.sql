-- uses: sales
-- Welch's test up to its p-value, for which SQL has no function.
WITH people AS (
    SELECT ('0x' || md5(customer_unique_id)[:8])::BIGINT % 2 = 1 AS in_b, sum(total_item_value)::DOUBLE AS value
    FROM sales
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
), arms AS (
    SELECT count(*) FILTER (NOT in_b) AS n_a, count(*) FILTER (in_b) AS n_b,
        avg(value) FILTER (NOT in_b) AS mean_a, avg(value) FILTER (in_b) AS mean_b,
        var_samp(value) FILTER (NOT in_b) AS var_a, var_samp(value) FILTER (in_b) AS var_b
    FROM people
)
SELECT *, (mean_b - mean_a) / sqrt(nullif(var_a / n_a + var_b / n_b, 0)) AS t_stat,
    (var_a / n_a + var_b / n_b) ^ 2 / nullif((var_a / n_a) ^ 2 / (n_a - 1) + (var_b / n_b) ^ 2 / (n_b - 1), 0)
        AS degrees_of_freedom
FROM arms

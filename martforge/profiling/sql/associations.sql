-- uses: staged_cells
-- Chi-square over the full table of levels, for the profiled pairs of categories and of binned numbers.
WITH pairs AS (
    SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b, b.data_type <> 'string' AS is_mixed,
        a.text AS level_a, b.text, if(a.text IS NULL, NULL, b.finite) AS x,
        min(x) OVER (PARTITION BY column_a, column_b) AS low, max(x) OVER (PARTITION BY column_a, column_b) AS high
    FROM staged_cells a
    JOIN staged_cells b ON a.table_name = b.table_name AND a.row_id IS NOT DISTINCT FROM b.row_id
    WHERE a.column_name LIKE '%city' AND b.column_name LIKE '%state'
        OR a.column_name = 'payment_type' AND b.column_name IN ('payment_installments', 'payment_sequential')
        OR a.column_name = 'payment_installments' AND b.column_name = 'payment_sequential'
        OR a.column_name IN ('product_category_name', 'geolocation_state') AND b.data_type <> 'string'
), observed AS (
    SELECT column_a, column_b, level_a,
        coalesce(text, if(low = high, 0, least(9, floor((x - low) * 10 / (high - low))))::VARCHAR) AS level_b,
        count(*) AS size
    FROM pairs
    WHERE level_a IS NOT NULL AND (text IS NOT NULL OR x IS NOT NULL)
    GROUP BY ALL
), margins_a AS (
    SELECT column_a, column_b, level_a, sum(size) AS size_a, sum(sum(size)) OVER (PARTITION BY column_a, column_b) AS n
    FROM observed
    GROUP BY column_a, column_b, level_a
), margins_b AS (
    SELECT column_a, column_b, level_b, sum(size) AS size_b FROM observed GROUP BY ALL
), tested AS (
    SELECT column_a, column_b, n, count(DISTINCT level_a) AS r, count(DISTINCT level_b) AS k,
        sum((coalesce(size, 0) - size_a * size_b / n) ^ 2 / (size_a * size_b / n)) AS statistic
    FROM margins_a JOIN margins_b USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, level_a, level_b)
    GROUP BY ALL
)
SELECT table_name, column_a, column_b, is_mixed, coalesce(n, 0)::BIGINT AS pair_count,
    coalesce(r, 0) AS levels_a, coalesce(k, 0) AS levels_b, if(least(r, k) > 1, statistic, NULL) AS chi_square,
    sqrt(chi_square / (n * (least(r, k) - 1))) AS cramers_v
FROM (SELECT DISTINCT table_name, column_a, column_b, is_mixed FROM pairs) LEFT JOIN tested USING (column_a, column_b)

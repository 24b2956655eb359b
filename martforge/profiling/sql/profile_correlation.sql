-- uses: staged_cells
WITH pairs AS (
    SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b,
        if(b.finite IS NULL, NULL, a.finite) AS x, if(a.finite IS NULL, NULL, b.finite) AS y
    FROM staged_cells a
    JOIN staged_cells b ON a.table_name = b.table_name AND a.row_id IS NOT DISTINCT FROM b.row_id
    WHERE a.column_name < b.column_name AND 'string' NOT IN (a.data_type, b.data_type)
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY x), by_y AS (PARTITION BY column_a, column_b ORDER BY y)
)
SELECT table_name, column_a, column_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(rank_x, rank_y) FILTER (x IS NOT NULL)) AS spearman
FROM ranked
GROUP BY table_name, column_a, column_b

-- uses: staged_cells
WITH pairs AS (
    SELECT table_name, a.column_name AS column_a, b.column_name AS column_b, a.finite AS x, b.finite AS y
    FROM staged_cells a JOIN staged_cells b USING (table_name, row_id)
    WHERE a.column_name < b.column_name AND a.finite IS NOT NULL AND b.finite IS NOT NULL
), scaled AS (
    SELECT *, (x - min(x) OVER pair) * 10 / nullif(max(x) OVER pair - min(x) OVER pair, 0) AS place_a,
        (y - min(y) OVER pair) * 10 / nullif(max(y) OVER pair - min(y) OVER pair, 0) AS place_b
    FROM pairs
    WINDOW pair AS (PARTITION BY column_a, column_b)
)
SELECT table_name, column_a, column_b, least(9, floor(coalesce(place_a, 0)))::INT AS bin_a,
    least(9, floor(coalesce(place_b, 0)))::INT AS bin_b, count(*) AS row_count
FROM scaled
GROUP BY ALL

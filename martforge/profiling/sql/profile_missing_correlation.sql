-- uses: staged_cells
SELECT table_name, a.column_name AS column_a, b.column_name AS column_b,
    count(*) FILTER (a.is_missing) AS missing_a, count(*) FILTER (b.is_missing) AS missing_b,
    count(*) FILTER (a.is_missing AND b.is_missing) AS missing_both,
    corr(a.is_missing::INT, b.is_missing::INT) AS correlation
FROM staged_cells a JOIN staged_cells b USING (table_name, row_id)
WHERE a.column_name < b.column_name
GROUP BY table_name, column_a, column_b
HAVING missing_a BETWEEN 1 AND count(*) - 1 AND missing_b BETWEEN 1 AND count(*) - 1

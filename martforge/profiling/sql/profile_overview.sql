-- uses: staged_rows, staged_columns
WITH widths AS (
    SELECT table_name, count(*)::INT AS column_count FROM staged_columns GROUP BY table_name
), gapped AS (
    SELECT *, column_count - list_count(texts) - list_count(numbers) AS gaps
    FROM widths LEFT JOIN staged_rows USING (table_name)
)
SELECT table_name, count(row_id) AS row_count, column_count, coalesce(sum(gaps), 0)::BIGINT AS missing_cells,
    100 * missing_cells / nullif(row_count * column_count, 0) AS missing_pct,
    count(*) FILTER (gaps > 0) AS rows_with_missing,
    row_count - count(DISTINCT (texts, numbers)) FILTER (row_id IS NOT NULL) AS duplicate_rows,
    100 * duplicate_rows / nullif(row_count, 0) AS duplicate_pct
FROM gapped
GROUP BY table_name, column_count

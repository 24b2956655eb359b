-- uses: staged_cells
WITH patterns AS (
    SELECT table_name,
        coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '') AS missing_columns,
        count(*) FILTER (is_missing)::INT AS missing_count
    FROM staged_cells
    WHERE row_id IS NOT NULL
    GROUP BY table_name, row_id
)
SELECT table_name, missing_columns, missing_count, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
FROM patterns
GROUP BY table_name, missing_columns, missing_count

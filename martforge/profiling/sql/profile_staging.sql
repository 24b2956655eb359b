-- uses: staged_cells
WITH counts AS (
    SELECT table_name, column_name, data_type, text, number, is_missing, count(row_id) AS copies
    FROM staged_cells
    GROUP BY ALL
)
SELECT table_name, column_name, data_type, sum(copies)::BIGINT AS row_count,
    sum(if(is_missing, copies, 0))::BIGINT AS missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_pct,
    count(*) FILTER (copies > 0 AND NOT is_missing) AS distinct_count,
    100 * distinct_count / nullif(row_count - missing_count, 0) AS distinct_pct,
    count(*) FILTER (copies = 1 AND NOT is_missing) AS single_count
FROM counts
GROUP BY table_name, column_name, data_type

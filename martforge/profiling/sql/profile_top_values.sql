-- uses: staged_cells
WITH counts AS (
    SELECT table_name, column_name, coalesce(text, number::BIGINT::VARCHAR) AS value, count(*) AS value_count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_pct
    FROM staged_cells
    WHERE data_type <> 'double'
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY value_count DESC, value)::INT AS position,
    value, value_count, share_pct
FROM counts
WHERE value IS NOT NULL
QUALIFY position <= 10

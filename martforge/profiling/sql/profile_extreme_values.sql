-- uses: staged_cells
WITH counts AS (
    SELECT table_name, column_name, number AS value, count(*) AS value_count, unnest(['low', 'high']) AS side
    FROM staged_cells
    WHERE number IS NOT NULL
    GROUP BY table_name, column_name, number
)
SELECT table_name, column_name, side,
    row_number() OVER (PARTITION BY table_name, column_name, side ORDER BY if(side = 'low', value, -value))::INT
        AS position,
    value, value_count
FROM counts
QUALIFY position <= 10

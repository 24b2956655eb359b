-- uses: staged_cells
WITH extremes AS (
    SELECT table_name, column_name, min(finite) AS low, max(finite) AS high
    FROM staged_cells
    WHERE finite IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT table_name, column_name, if(low = high, 0, least(49, floor((finite - low) * 50 / (high - low))))::INT AS bin,
        count(*) AS size
    FROM staged_cells JOIN extremes USING (table_name, column_name)
    WHERE finite IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name, bin, low + bin * (high - low) / 50 AS lower_edge,
    low + (bin + 1) * (high - low) / 50 AS upper_edge, coalesce(size, 0) AS value_count
FROM (SELECT *, unnest(range(if(low = high, 1, 50)))::INT AS bin FROM extremes)
LEFT JOIN filled USING (table_name, column_name, bin)

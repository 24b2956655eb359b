-- uses: staged_cells
SELECT table_name, column_name, count(text) AS value_count, count(*) FILTER (text = '') AS empty_count,
    coalesce(sum(length(text)), 0)::BIGINT AS total_length, min(length(text))::INT AS min_length,
    avg(length(text)) AS mean_length, median(length(text)) AS median_length, max(length(text))::INT AS max_length
FROM staged_cells
WHERE data_type = 'string'
GROUP BY table_name, column_name

-- uses: staged_cells
SELECT table_name, column_name, count(finite) AS value_count, quantile_cont(finite, 0.05) AS p05,
    quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50, quantile_cont(finite, 0.75) AS p75,
    quantile_cont(finite, 0.95) AS p95, p75 - p25 AS iqr, mad(finite) AS mad
FROM staged_cells
WHERE data_type <> 'string'
GROUP BY table_name, column_name

-- uses: staged_cells
WITH centred AS (
    SELECT *, finite - avg(finite) OVER (PARTITION BY table_name, column_name) AS deviation
    FROM staged_cells
    WHERE data_type <> 'string'
)
SELECT table_name, column_name, count(finite) AS value_count, count(*) FILTER (isinf(number)) AS infinite_count,
    count(*) FILTER (finite = 0) AS zero_count, count(*) FILTER (finite < 0) AS negative_count,
    coalesce(sum(finite), 0) AS total, avg(finite) AS mean, min(finite) AS min_value, max(finite) AS max_value,
    max_value - min_value AS value_range, var_samp(finite) AS variance, stddev_samp(finite) AS std_dev,
    std_dev / nullif(mean, 0) AS cv,
    if(value_count >= 3, if(value_range = 0, 0, skewness(deviation)), NULL) AS skewness,
    if(value_count >= 4, if(value_range = 0, 0, kurtosis(deviation)), NULL) AS kurtosis
FROM centred
GROUP BY table_name, column_name

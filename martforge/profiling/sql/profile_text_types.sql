-- uses: staged_cells
WITH kinds AS (
    SELECT table_name, column_name, count(text) AS size,
        count(*) FILTER (regexp_full_match(text, ' *[+-]?\d{1,18} *')) AS integer_count,
        count(*) FILTER (is_decimal) - integer_count AS decimal_count,
        count(moment) AS time_count,
        size - integer_count - decimal_count - time_count AS text_count
    FROM staged_cells
    WHERE data_type = 'string'
    GROUP BY table_name, column_name
), typed AS (
    SELECT *, list_transform([100, 95], lambda needed: CASE
        WHEN size = 0 THEN 'text'
        WHEN integer_count * 100 >= size * needed THEN 'integer'
        WHEN (integer_count + decimal_count) * 100 >= size * needed THEN 'decimal'
        WHEN time_count * 100 >= size * needed THEN 'time'
        ELSE 'text' END) AS types
    FROM kinds
)
SELECT * EXCLUDE (size, types), types[1] AS inferred_type, types[2] AS likely_type FROM typed

-- uses: staged_cells
SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (number < 0 OR number = 0 AND regexp_matches(column_name, '(_g|_cm|price|score)$')) AS too_low,
    count(*) FILTER (column_name = 'review_score' AND number > 5) AS too_high,
    min(number) AS min_value, max(number) AS max_value
FROM staged_cells
WHERE column_name = 'review_score' OR data_type = 'double' AND table_name <> 'raw_geolocation'
GROUP BY table_name, column_name

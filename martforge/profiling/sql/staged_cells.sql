-- uses: staged_rows, staged_columns
-- One row per cell. A column of an empty table has a single row, whose row_id is null.
SELECT table_name, column_name, data_type, row_id,
    if(data_type = 'string', texts[place], NULL) AS text,
    if(data_type = 'string', NULL, numbers[place]) AS number,
    if(isfinite(number), number, NULL) AS finite,
    if(length(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR = text, try_cast(text AS TIMESTAMP), NULL) AS moment,
    regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_decimal,
    row_id IS NOT NULL AND text IS NULL AND number IS NULL AS is_missing
FROM staged_columns LEFT JOIN staged_rows USING (table_name)

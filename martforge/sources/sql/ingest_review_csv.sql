-- uses: review_record_outcomes
WITH unquoted AS (
    SELECT source_row, file_name,
        list_transform(regexp_extract_all(record || ',', '("([^"]|"")*"|[^,"]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM review_record_outcomes
    WHERE outcome = 'accepted'
), present AS (
    -- The list holds the whole fields that stand for a missing value.
    SELECT source_row, file_name, list_transform(fields, lambda field: if(field IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, field)) AS fields
    FROM unquoted
)
SELECT source_row, file_name, fields[1] AS review_id, fields[2] AS order_id,
    if(regexp_full_match(fields[3], '-?[0-9]{1,9}'), try_cast(fields[3] AS INT), NULL) AS review_score,
    fields[4] AS review_comment_title, fields[5] AS review_comment_message,
    fields[6] AS review_creation_date, fields[7] AS review_answer_timestamp
FROM present

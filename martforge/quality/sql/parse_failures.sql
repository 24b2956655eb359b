-- uses: staged_cells
WITH texts AS (
    SELECT table_name, column_name, text, count(row_id) AS copies,
        coalesce(if(table_name = 'raw_payments', is_decimal AND isfinite(try_cast(text AS DOUBLE)), moment IS NOT NULL),
            false) AS is_valid,
        text IS NOT NULL AND NOT is_valid AS has_failed
    FROM staged_cells
    WHERE regexp_matches(column_name, '_(timestamp|at|date)$|^payment_(sequential|installments|value)$')
    GROUP BY table_name, column_name, text, is_decimal, moment
)
SELECT table_name, column_name, sum(if(text IS NULL, copies, 0))::BIGINT AS null_count,
    sum(if(is_valid, copies, 0))::BIGINT AS parsed_count, sum(if(has_failed, copies, 0))::BIGINT AS failed_count,
    first(text ORDER BY copies DESC, text) FILTER (has_failed) AS commonest_failure,
    max(if(has_failed, copies, 0)) AS commonest_count
FROM texts
GROUP BY table_name, column_name

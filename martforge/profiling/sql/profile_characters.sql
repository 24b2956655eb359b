-- uses: staged_cells
WITH letters AS (
    SELECT table_name, column_name, row_id, unicode(unnest(regexp_extract_all(text, '(?s).'))) AS code_point
    FROM staged_cells
    WHERE regexp_matches(column_name, '_(title|message|city|category_name)$') AND table_name <> 'raw_categories'
)
SELECT table_name, column_name, code_point, count(*) AS char_count, count(DISTINCT row_id) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_pct
FROM letters
GROUP BY table_name, column_name, code_point

-- uses: staged_cells
SELECT table_name, column_name, count(moment) AS valid_count, count(DISTINCT moment::DATE) AS distinct_days,
    min(moment) AS earliest, max(moment) AS latest, (latest::DATE - earliest::DATE)::INT AS span_days,
    count(*) FILTER (moment::TIME = TIME '00:00:00') AS midnight_count
FROM staged_cells
WHERE regexp_matches(column_name, '_(timestamp|at|date)$')
GROUP BY table_name, column_name

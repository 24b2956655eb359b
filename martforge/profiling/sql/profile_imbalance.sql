-- uses: staged_cells
SELECT table_name, column_name, count(DISTINCT text) AS distinct_count,
    if(distinct_count > 0, entropy(text), NULL) AS entropy_bits,
    if(distinct_count > 1, 1 - entropy_bits / log2(distinct_count), NULL) AS imbalance
FROM staged_cells
WHERE regexp_matches(column_name, '_(city|state|status|type|installments|sequential)$')
GROUP BY table_name, column_name

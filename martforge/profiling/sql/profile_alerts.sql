-- uses: profile_staging, profile_numeric
SELECT table_name, column_name, 'constant' AS alert, distinct_count::DOUBLE AS measure
FROM profile_staging WHERE distinct_count = 1
UNION ALL SELECT table_name, column_name, 'unique', distinct_count
FROM profile_staging WHERE distinct_count >= 2 AND distinct_count = row_count - missing_count
UNION ALL SELECT table_name, column_name, 'high_cardinality', distinct_count
FROM profile_staging WHERE data_type = 'string' AND distinct_count > 50
UNION ALL SELECT table_name, column_name, 'missing', missing_count / row_count
FROM profile_staging WHERE missing_count * 100 > row_count
UNION ALL SELECT table_name, column_name, 'zeros', zero_count / row_count
FROM profile_staging JOIN profile_numeric USING (table_name, column_name) WHERE zero_count * 100 > row_count
UNION ALL SELECT table_name, column_name, 'skewed', skewness
FROM profile_numeric WHERE abs(skewness) > 20

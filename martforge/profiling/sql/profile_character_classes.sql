-- uses: profile_characters
SELECT table_name, column_name, CASE
    WHEN chr(code_point) ~ '\p{Lu}' THEN 'upper_case_letter'
    WHEN chr(code_point) ~ '\p{Ll}' THEN 'lower_case_letter'
    WHEN chr(code_point) ~ '\p{L}' THEN 'other_letter'
    WHEN chr(code_point) ~ '\p{M}' THEN 'mark'
    WHEN chr(code_point) ~ '\p{N}' THEN 'number'
    WHEN chr(code_point) ~ '\p{P}' THEN 'punctuation'
    WHEN chr(code_point) ~ '\p{S}' THEN 'symbol'
    WHEN chr(code_point) ~ '\p{Z}' THEN 'separator'
    ELSE 'other' END AS character_class,
    count(*) AS code_points, sum(char_count)::BIGINT AS char_count, sum(share_pct) AS share_pct
FROM profile_characters
GROUP BY ALL

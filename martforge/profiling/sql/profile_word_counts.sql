WITH pieces AS (
    SELECT column_name, unnest(regexp_split_to_array(lower(comment), '[\t-\r\x{85}\p{Z}]+')) AS piece
    FROM (UNPIVOT raw_reviews ON review_comment_title, review_comment_message INTO NAME column_name VALUE comment)
), words AS (
    SELECT column_name, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word FROM pieces
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, word)::INT AS position, word,
    count(*) AS word_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM words
WHERE word <> ''
GROUP BY column_name, word
QUALIFY position <= 100

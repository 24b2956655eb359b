-- uses: text_forms
-- Every staged review, repeats included, with trimmed comments and parsed times.
SELECT review_id, order_id, review_score,
    nullif(title.trimmed, '') AS review_comment_title, nullif(message.trimmed, '') AS review_comment_message,
    list_filter([COLUMNS('^review_.*_(date|timestamp)$')],
        lambda t: length(t) = 19 AND try_cast(t AS TIMESTAMP)::VARCHAR = t)[1]::TIMESTAMP AS '\0'
FROM raw_reviews
LEFT JOIN text_forms title ON title.text = raw_reviews.review_comment_title
LEFT JOIN text_forms message ON message.text = raw_reviews.review_comment_message

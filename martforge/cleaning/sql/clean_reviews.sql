-- uses: parsed_reviews
SELECT DISTINCT *,
    review_comment_title IS NOT NULL AS has_review_title,
    review_comment_message IS NOT NULL AS has_review_message,
    coalesce(review_answer_timestamp < review_creation_date, false) AS answer_before_review_creation,
    round_even((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 8640, 0) / 10 AS response_time_days
FROM parsed_reviews

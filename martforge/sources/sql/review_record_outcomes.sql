SELECT *, CASE
    WHEN coalesce(record, '') IN ('', 'review_id,order_id,review_score,review_comment_title,review_comment_message,'
        || 'review_creation_date,review_answer_timestamp') THEN 'skipped'
    WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^,"\r\n]*),){1,7}') THEN 'accepted'
    ELSE 'rejected' END AS outcome
FROM raw_review_csv

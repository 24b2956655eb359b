-- uses: clean_reviews, clean_orders
SELECT if(NOT is_delivered_to_customer, 'undelivered', if(delivered_on_time, 'on_time', 'late')) AS delivery_status,
    review_score, count(*) AS review_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY delivery_status) AS share_pct,
    100 * avg(has_review_message::INT) AS message_pct, avg(response_time_days) AS avg_response_days
FROM clean_reviews JOIN clean_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY delivery_status, review_score

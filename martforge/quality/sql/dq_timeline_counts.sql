-- uses: order_versions, parsed_reviews
WITH staged AS (
    SELECT * FROM order_versions WHERE NOT is_update
), events(rule, later, earlier) AS (
    SELECT 'approved_before_purchase', order_approved_at, order_purchase_timestamp FROM staged
    UNION ALL SELECT 'carrier_before_purchase', order_delivered_carrier_date, order_purchase_timestamp FROM staged
    UNION ALL SELECT 'customer_delivery_before_purchase', order_delivered_customer_date, order_purchase_timestamp
    FROM staged
    UNION ALL SELECT 'customer_delivery_before_carrier', order_delivered_customer_date, order_delivered_carrier_date
    FROM staged
    UNION ALL SELECT 'estimated_delivery_before_purchase', order_estimated_delivery_date, order_purchase_timestamp
    FROM staged
    UNION ALL SELECT 'answer_before_review_creation', review_answer_timestamp, review_creation_date FROM parsed_reviews
    UNION ALL SELECT unnest(['approved_before_purchase', 'carrier_before_purchase', 'customer_delivery_before_purchase',
        'customer_delivery_before_carrier', 'estimated_delivery_before_purchase', 'answer_before_review_creation']),
        NULL, NULL
)
SELECT rule, count(later < earlier) AS rows_compared, count(*) FILTER (later < earlier) AS violations,
    max(epoch(earlier) - epoch(later)) FILTER (later < earlier)::BIGINT AS worst_seconds
FROM events
GROUP BY rule

-- Every staged order row and every later export of one, with parsed times and what follows from them.
-- A time is valid if it survives a round trip through the canonical 19-character form.
WITH versions AS (
    SELECT *, false AS is_update FROM raw_orders
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM raw_order_updates
), parsed AS (
    SELECT source_row, exported_at, is_update, order_id, customer_id, order_status,
        list_filter([COLUMNS('^order_.*_(timestamp|at|date)$')],
            lambda t: length(t) = 19 AND try_cast(t AS TIMESTAMP)::VARCHAR = t)[1]::TIMESTAMP AS '\0'
    FROM versions
), seconds AS (
    SELECT *, epoch(order_purchase_timestamp) AS bought, epoch(order_approved_at) AS approved,
        epoch(order_delivered_carrier_date) AS shipped, epoch(order_delivered_customer_date) AS arrived,
        epoch(order_estimated_delivery_date) AS promised
    FROM parsed
)
SELECT * EXCLUDE (bought, approved, shipped, arrived, promised),
    approved IS NOT NULL AS is_approved,
    shipped IS NOT NULL AS is_delivered_to_carrier,
    arrived IS NOT NULL AS is_delivered_to_customer,
    coalesce(approved < bought, false) AS approved_before_purchase,
    coalesce(shipped < bought, false) AS carrier_before_purchase,
    coalesce(arrived < bought, false) AS customer_delivery_before_purchase,
    coalesce(arrived < shipped, false) AS customer_delivery_before_carrier,
    coalesce(promised < bought, false) AS estimated_delivery_before_purchase,
    coalesce(least(approved, shipped, arrived, promised) < bought OR arrived < shipped, false) AS has_timeline_issue,
    round_even((approved - bought) / 8640, 0) / 10 AS days_to_approve,
    round_even((shipped - bought) / 8640, 0) / 10 AS days_to_carrier,
    round_even((arrived - bought) / 8640, 0) / 10 AS days_to_deliver,
    round_even((arrived - shipped) / 8640, 0) / 10 AS days_carrier_to_customer,
    coalesce(arrived <= promised, false) AS delivered_on_time
FROM seconds

-- uses: parsed_payments
WITH kept AS (
    SELECT *, payment_value / nullif(payment_installments, 0) * 100 AS cents
    FROM parsed_payments
    WHERE payment_sequential > 0 AND payment_installments >= 0 AND payment_value > 0 AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY source_row) = 1
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
    payment_installments > 1 AS is_installment_payment,
    if(cents - floor(cents) = 0.5, 2 * round(cents / 2), round(cents)) / 100 AS payment_value_per_installment
FROM kept

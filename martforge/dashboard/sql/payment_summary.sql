-- uses: clean_payments
SELECT payment_type, count(*) AS payment_records, count(DISTINCT order_id) AS order_count,
    sum(payment_value) AS total_payment_value, avg(payment_value) AS avg_payment_value,
    avg(payment_installments) AS avg_installments, 100 * avg(is_installment_payment::INT) AS installment_payment_rate
FROM clean_payments
GROUP BY payment_type

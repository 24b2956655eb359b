-- uses: clean_payments
SELECT payment_type, payment_installments, count(*) AS payment_records,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share_pct,
    sum(payment_value) AS total_payment_value, avg(payment_value) AS avg_payment_value,
    avg_payment_value / nullif(payment_installments, 0) AS avg_value_per_installment
FROM clean_payments
GROUP BY payment_type, payment_installments

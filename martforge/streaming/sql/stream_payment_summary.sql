-- uses: payment_summary
SELECT payment_type, payment_records, total_payment_value, avg_installments, installment_payment_rate
FROM payment_summary

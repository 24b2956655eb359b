-- uses: text_forms
-- Every staged payment, repeats included, with parsed numbers and a standard method.
SELECT source_row, order_id, coalesce(lower(trimmed), 'unknown') AS payment_type,
    list_filter([COLUMNS('^payment_(sequential|installments|value)$')],
        lambda t: regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(t AS DOUBLE)))[1]::DOUBLE AS '\0'
FROM raw_payments LEFT JOIN text_forms ON text = raw_payments.payment_type

-- Each distinct payment-terms text with its term days and usage.
SELECT invoice_payment_terms AS terms, TRY_CAST(NULLIF(regexp_extract(invoice_payment_terms, '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER) AS payment_term_number,
       count(*) AS "rows", TRY_CAST(NULLIF(regexp_extract(invoice_payment_terms, '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER) IS NOT NULL AS has_term_days
FROM form_response GROUP BY invoice_payment_terms

-- uses: stage_form_response
-- Fee revenue per client key and invoice month (2026 staging).
SELECT nullif(lower(regexp_replace(client_name, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS client_key,
       CAST(date_trunc('month', payment_term_date) AS DATE) AS invoice_month, count(*) AS invoices,
       CAST(round(sum(invoice_amount), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(max(invoice_amount), 2) AS DECIMAL(38,2)) AS largest_invoice
FROM stage_form_response WHERE invoice_amount IS NOT NULL
GROUP BY 1, 2

-- uses: stage_form_response
-- Payment speed per client key over paid 2026 invoices.
WITH pays AS (
    SELECT Job_Order_Number AS job_order_number, count(DISTINCT row_id) AS payments,
           min(CAST(Payment_Received_Date AS DATE)) AS first_payment_date,
           max(CAST(Payment_Received_Date AS DATE)) AS last_payment_date
    FROM form_payment WHERE Job_Order_Number IS NOT NULL GROUP BY 1
), matched AS (
    SELECT s.form_response_pk, s.job_order_number, s.client_name, s.invoice_amount,
           s.payment_term_date AS inv_date, s.payment_term_date + s.payment_term_number AS inv_due_date,
           coalesce(p.payments, 0) AS payments, p.first_payment_date, p.last_payment_date
    FROM stage_form_response s LEFT JOIN pays p ON s.job_order_number = p.job_order_number
    WHERE s.invoice_amount IS NOT NULL
)
SELECT lower(regexp_replace(client_name, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS client_key, count(*) AS paid_invoices,
       avg(CAST(date_diff('day', inv_date, first_payment_date) AS DOUBLE)) AS mean_days,
       CAST(max(date_diff('day', inv_date, first_payment_date)) AS INTEGER) AS max_days,
       avg(CASE WHEN first_payment_date > inv_due_date THEN 1.0 WHEN first_payment_date <= inv_due_date THEN 0.0 END)
           AS late_rate
FROM matched WHERE inv_date IS NOT NULL AND first_payment_date IS NOT NULL GROUP BY 1

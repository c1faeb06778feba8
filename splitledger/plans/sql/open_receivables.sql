-- uses: stage_form_response
-- Invoices past due on 2026-06-30 with no payment received by then, aged.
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
SELECT form_response_pk, job_order_number, client_name, inv_due_date,
       CAST(round(invoice_amount, 2) AS DECIMAL(38,2)) AS amount_due,
       CAST(date_diff('day', inv_due_date, DATE '2026-06-30') AS INTEGER) AS days_overdue,
       CASE WHEN date_diff('day', inv_due_date, DATE '2026-06-30') <= 30 THEN '1-30'
            WHEN date_diff('day', inv_due_date, DATE '2026-06-30') <= 60 THEN '31-60'
            WHEN date_diff('day', inv_due_date, DATE '2026-06-30') <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket
FROM matched
WHERE inv_due_date IS NOT NULL AND inv_due_date < DATE '2026-06-30'
  AND (first_payment_date IS NULL OR first_payment_date > DATE '2026-06-30')

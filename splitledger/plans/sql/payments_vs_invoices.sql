-- uses: stage_form_response
-- Billable 2026 invoices with their payments (copies of a payment row count once).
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
SELECT form_response_pk, job_order_number, inv_date, inv_due_date, payments, first_payment_date, last_payment_date,
       CAST(date_diff('day', inv_date, first_payment_date) AS INTEGER) AS days_to_first_payment,
       first_payment_date > inv_due_date AS paid_late
FROM matched

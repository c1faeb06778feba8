-- Staged payments: every raw row (repeats included) numbered by row_id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number FROM form_payment
)
SELECT md5('form_payment-' || CAST(source_row_number AS VARCHAR)) AS form_payment_pk,
       Job_Order_Number AS job_order_number,
       CAST(Payment_Received_Date AS DATE) AS payment_received_date,
       Employee__Name AS recruiter_name,
       'form_payment' AS source_key, source_row_number
FROM numbered

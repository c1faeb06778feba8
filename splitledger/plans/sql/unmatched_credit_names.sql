-- uses: invoice_detail
-- Credited names without an email.
SELECT recruiter_name, count(*) AS credit_rows, count(DISTINCT form_response_pk) AS invoices,
       CAST(round(sum(credit_amount), 2) AS DECIMAL(38,2)) AS credit_amount
FROM invoice_detail WHERE recruiter_email IS NULL GROUP BY recruiter_name

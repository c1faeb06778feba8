-- uses: invoice_detail
-- Invoices whose credited shares (duplicates included) do not sum to exactly 1.
SELECT form_response_pk, any_value(job_order_number) AS job_order_number, any_value(client_name) AS client_name,
       CAST(sum(credit_percentage) AS DECIMAL(19,6)) AS share_total, count(*) AS credit_rows
FROM invoice_detail WHERE NOT is_valid_split GROUP BY form_response_pk

-- uses: invoice_detail
-- Credit per invoice month and role with the role's share of the month.
WITH by_role AS (
    SELECT CAST(date_trunc('month', inv_date) AS DATE) AS invoice_month, credit_role, count(*) AS credit_rows,
           count(DISTINCT form_response_pk) AS invoices, sum(credit_amount) AS s
    FROM invoice_detail GROUP BY 1, 2
)
SELECT invoice_month, credit_role, credit_rows, invoices, CAST(round(s, 2) AS DECIMAL(38,2)) AS credit_amount,
       CASE WHEN sum(s) OVER (PARTITION BY invoice_month) <> 0
            THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY invoice_month) AS DOUBLE) END AS share_of_month
FROM by_role

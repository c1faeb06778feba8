-- uses: invoice_detail
-- Commission rows for reporting year 2026: invoice x exact recruiter name with
-- summed share and credit, role-ordered notes and never-resetting running totals.
WITH ordered AS (
    SELECT *, CASE credit_role WHEN 'Agreement/Job Order' THEN 1 WHEN 'Account Manager' THEN 2
                               WHEN 'Working Candidate' THEN 3 WHEN 'Candidate Ownership' THEN 4
                               ELSE 5 END AS role_ordinal
    FROM invoice_detail
), aggregated AS (
    SELECT form_response_pk, recruiter_name, inv_date, job_order_number, client_name AS company,
           candidate_name, inv_due_date,
           CAST(round(invoice_amount, 2) AS DECIMAL(18,2)) AS commissionable_sales,
           CAST(sum(credit_percentage) AS DECIMAL(19,6)) AS invoice_split_commissions_percent,
           CAST(round(sum(credit_amount), 2) AS DECIMAL(38,2)) AS invoice_split_commissions_amount,
           string_agg(split_description, ' | ' ORDER BY role_ordinal, split_description) AS notes
    FROM ordered
    GROUP BY form_response_pk, recruiter_name, inv_date, job_order_number, client_name,
             candidate_name, inv_due_date, invoice_amount
)
SELECT md5(form_response_pk || '-' || recruiter_name) AS commission_pk,
       form_response_pk, recruiter_name, inv_date, job_order_number, company, candidate_name,
       inv_due_date, commissionable_sales, invoice_split_commissions_percent,
       invoice_split_commissions_amount, notes,
       CAST(sum(commissionable_sales) OVER w AS DECIMAL(38,2)) AS total_sales_ytd,
       CAST(sum(invoice_split_commissions_amount) OVER w AS DECIMAL(38,2)) AS total_commission_ytd
FROM aggregated
WINDOW w AS (PARTITION BY recruiter_name ORDER BY inv_date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

-- uses: submission_credits
-- Commission rows of every reporting year: credits of each job order's newest submission by the year of its
-- offer, with running totals of that year's run.
WITH newest AS (
    SELECT row_id, row_number() OVER (ORDER BY row_id) AS number, job_order_number, "timestamp" FROM form_response
    QUALIFY row_number() OVER (PARTITION BY job_order_number ORDER BY "timestamp" DESC NULLS LAST, row_id DESC) = 1
), rolled AS (
    SELECT md5('form_response-' || CAST(n.number AS VARCHAR)) AS form_response_pk, c.report_year, c.recruiter_name,
           any_value(c.inv_date) AS inv_date, any_value(c.job_order_number) AS job_order_number,
           any_value(c.client_name) AS company, any_value(c.candidate_name) AS candidate_name,
           any_value(c.inv_date) + any_value(TRY_CAST(NULLIF(regexp_extract(c.invoice_payment_terms,
               '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER)) AS inv_due_date,
           CAST(round(any_value(c.invoice_amount), 2) AS DECIMAL(18,2)) AS commissionable_sales,
           CAST(sum(c.share) AS DECIMAL(19,6)) AS invoice_split_commissions_percent,
           CAST(round(sum(CAST(CAST(c.share AS DECIMAL(38,6)) * c.invoice_amount AS DECIMAL(34,14))), 2) AS DECIMAL(38,2)) AS invoice_split_commissions_amount,
           string_agg(CAST(round(c.share * 100, 1) AS VARCHAR) || '% credit — ' || c.label, ' | ' ORDER BY c.ordinal) AS notes
    FROM submission_credits c JOIN newest n ON c.row_id = n.row_id
    GROUP BY ALL
)
SELECT report_year, md5(form_response_pk || '-' || recruiter_name) AS commission_pk, form_response_pk, recruiter_name, inv_date,
       job_order_number, company, candidate_name, inv_due_date, commissionable_sales, invoice_split_commissions_percent,
       invoice_split_commissions_amount, notes, CAST(sum(commissionable_sales) OVER so_far AS DECIMAL(38,2)) AS total_sales_ytd,
       CAST(sum(invoice_split_commissions_amount) OVER so_far AS DECIMAL(38,2)) AS total_commission_ytd
FROM rolled
WINDOW so_far AS (PARTITION BY report_year, recruiter_name ORDER BY inv_date ASC NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

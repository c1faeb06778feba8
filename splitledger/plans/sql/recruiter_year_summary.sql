-- uses: commission
-- Per recruiter: invoices, gross sales, credit, mean share, date range, undated invoices.
SELECT recruiter_name, count(*) AS invoices,
       CAST(sum(commissionable_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(invoice_split_commissions_amount) AS DECIMAL(38,2)) AS credited,
       CAST(sum(invoice_split_commissions_percent) AS DOUBLE) / count(*) AS mean_share,
       min(inv_date) AS first_inv_date, max(inv_date) AS last_inv_date,
       count(*) FILTER (WHERE inv_date IS NULL) AS undated_invoices
FROM commission GROUP BY recruiter_name

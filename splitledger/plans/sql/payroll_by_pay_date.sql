-- uses: commission
-- Credit per recruiter and semi-monthly pay date of the invoice date.
SELECT recruiter_name, CASE WHEN day(inv_date) <= 15 THEN CAST(date_trunc('month', inv_date) AS DATE) + 14 ELSE last_day(inv_date) END AS pay_date, count(*) AS invoices,
       CAST(sum(invoice_split_commissions_amount) AS DECIMAL(38,2)) AS credited,
       CAST(sum(commissionable_sales) AS DECIMAL(38,2)) AS gross_sales
FROM commission WHERE inv_date IS NOT NULL GROUP BY 1, 2

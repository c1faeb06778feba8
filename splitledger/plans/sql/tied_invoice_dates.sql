-- uses: commission
-- Recruiter and date pairs holding several invoices (one shared running total).
SELECT recruiter_name, inv_date, count(*) AS invoices,
       CAST(sum(commissionable_sales) AS DECIMAL(38,2)) AS day_sales,
       CAST(sum(invoice_split_commissions_amount) AS DECIMAL(38,2)) AS day_credit,
       any_value(total_sales_ytd) AS total_sales_ytd, any_value(total_commission_ytd) AS total_commission_ytd
FROM commission GROUP BY recruiter_name, inv_date HAVING count(*) >= 2

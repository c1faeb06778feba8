-- uses: commission
-- Commission rows dated outside 2026, still inside the running totals.
SELECT commission_pk, recruiter_name, job_order_number, inv_date, CAST(year(inv_date) AS INTEGER) AS inv_year,
       invoice_split_commissions_amount AS credited, total_commission_ytd
FROM commission WHERE inv_date IS NOT NULL AND year(inv_date) <> 2026

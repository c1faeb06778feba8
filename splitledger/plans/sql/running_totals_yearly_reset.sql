-- uses: commission
-- Commission running totals restarting each calendar year of the invoice date;
-- undated rows form their own group per recruiter.
SELECT form_response_pk, recruiter_name, inv_date,
       CAST(sum(commissionable_sales) OVER w AS DECIMAL(38,2)) AS total_sales_ytd,
       CAST(sum(invoice_split_commissions_amount) OVER w AS DECIMAL(38,2)) AS total_commission_ytd
FROM commission
WINDOW w AS (PARTITION BY recruiter_name, year(inv_date) ORDER BY inv_date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

-- uses: commission
-- Top ten recruiters by credited amount per invoice month (ties by name).
WITH monthly AS (
    SELECT CAST(date_trunc('month', inv_date) AS DATE) AS invoice_month, recruiter_name,
           CAST(sum(invoice_split_commissions_amount) AS DECIMAL(38,2)) AS credited
    FROM commission WHERE inv_date IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY invoice_month ORDER BY credited DESC, recruiter_name) AS INTEGER) AS rank
    FROM monthly
)
SELECT invoice_month, rank, recruiter_name, credited FROM ranked WHERE rank <= 10

-- uses: paid_history
-- Commissions earned, paid and owed per recruiter and month.
WITH months AS (
    SELECT recruiter_name, month, sum(earned) AS earned, sum(paid) AS paid
    FROM (SELECT recruiter_name, CAST(date_trunc('month', inv_date) AS DATE) AS month, commission_amount AS earned, 0 AS paid
          FROM paid_history WHERE commission_amount IS NOT NULL
          UNION ALL
          SELECT recruiter_name, CAST(date_trunc('month', date_paid) AS DATE), 0, commission_amount
          FROM paid_history WHERE commission_amount IS NOT NULL AND date_paid IS NOT NULL)
    GROUP BY ALL
), closed AS (
    SELECT *, sum(earned - paid) OVER (PARTITION BY recruiter_name ORDER BY month) AS closing FROM months
)
SELECT recruiter_name, month,
       CAST(coalesce(lag(closing) OVER (PARTITION BY recruiter_name ORDER BY month), 0) AS DECIMAL(38,2)) AS opening_owed,
       CAST(earned AS DECIMAL(38,2)) AS earned, CAST(paid AS DECIMAL(38,2)) AS paid, CAST(closing AS DECIMAL(38,2)) AS closing_owed
FROM closed

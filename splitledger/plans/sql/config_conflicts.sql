-- uses: invoice_detail
-- Relationship names with several rows, and the credit rows they touch.
WITH names AS (
    SELECT primary_employee__name AS primary_recruiter_name, count(*) AS config_rows,
           count(DISTINCT primary_employee_email) AS emails, min(effective_from) AS first_effective,
           max(effective_from) AS last_effective
    FROM config_commission_relationship WHERE primary_employee__name IS NOT NULL
    GROUP BY primary_employee__name HAVING count(*) >= 2
)
SELECT n.*, (SELECT count(*) FROM invoice_detail d WHERE d.recruiter_name = n.primary_recruiter_name)
           AS affected_credit_rows
FROM names n

-- uses: payout_history_by_year
-- Commission rows of every reporting year with commission amount and payroll run.
SELECT c.*, CAST(round(c.invoice_split_commissions_amount * (
           SELECT arg_max(b.commission_percentage, b.row_id) FROM config_commission b
           WHERE b.employee_name = c.recruiter_name AND b.lower_amount <= c.total_commission_ytd
             AND (b.higher_amount IS NULL OR c.total_commission_ytd < b.higher_amount)
             AND b.effective_from = (SELECT max(v.effective_from) FROM config_commission v
                                     WHERE v.employee_name = c.recruiter_name AND v.effective_from <= c.inv_date)), 2)
       AS DECIMAL(38,2)) AS commission_amount,
       CASE WHEN day(p.pay_day) <= 15 THEN CAST(date_trunc('month', p.pay_day) AS DATE) + 14 ELSE last_day(p.pay_day) END AS date_paid
FROM payout_history_by_year c
LEFT JOIN (
    SELECT h.commission_pk, CASE WHEN h.hold_end IS NOT NULL AND f.first_paid IS NOT NULL THEN greatest(h.hold_end, f.first_paid) END AS pay_day
    FROM (
        SELECT c.commission_pk, c.job_order_number, c.inv_date + r.commission_hold_days AS hold_end
        FROM payout_history_by_year c JOIN config_commission_relationship r
          ON r.primary_employee__name = c.recruiter_name AND r.effective_from <= c.inv_date
        QUALIFY row_number() OVER (PARTITION BY c.commission_pk ORDER BY r.effective_from DESC, r.row_id DESC) = 1
    ) h LEFT JOIN (
        SELECT Job_Order_Number AS job, min(CAST(Payment_Received_Date AS DATE)) AS first_paid FROM form_payment GROUP BY 1
    ) f ON f.job = h.job_order_number
) p ON p.commission_pk = c.commission_pk

-- uses: commission, stage_config_relationship
-- When each commission may be paid: the later of hold end and first payment.
WITH hold AS (
    SELECT c.commission_pk, r.commission_hold_days
    FROM commission c JOIN stage_config_relationship r
      ON r.primary_recruiter_name = c.recruiter_name AND r.effective_from <= c.inv_date
    QUALIFY row_number() OVER (PARTITION BY c.commission_pk
                               ORDER BY r.effective_from DESC, r.source_row_number DESC) = 1
), first_paid AS (
    SELECT Job_Order_Number AS job_order_number, min(CAST(Payment_Received_Date AS DATE)) AS first_payment_date
    FROM form_payment WHERE Job_Order_Number IS NOT NULL GROUP BY 1
), dates AS (
    SELECT c.commission_pk, c.recruiter_name, c.job_order_number, c.inv_date,
           CAST(h.commission_hold_days AS INTEGER) AS commission_hold_days,
           c.inv_date + h.commission_hold_days AS guarantee_period_end, f.first_payment_date
    FROM commission c LEFT JOIN hold h ON c.commission_pk = h.commission_pk
    LEFT JOIN first_paid f ON c.job_order_number = f.job_order_number
), resolved AS (
    SELECT *, CASE WHEN guarantee_period_end IS NOT NULL AND first_payment_date IS NOT NULL
                   THEN greatest(guarantee_period_end, first_payment_date) END AS commission_pay_date
    FROM dates
)
SELECT * FROM resolved

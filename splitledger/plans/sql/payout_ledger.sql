-- uses: commission, stage_config_commission, stage_config_relationship, stage_config_bonus, stage_form_activity
-- One ledger of commission, annual-bonus and activity-bonus entries.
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
), daily AS (
    SELECT recruiter_name, inv_date, sum(invoice_split_commissions_amount) AS day_credit
    FROM commission WHERE inv_date IS NOT NULL GROUP BY 1, 2
), running AS (
    SELECT b.config_bonus_pk, b.employee_name, b.bonus_start_date, b.bonus_end_date, b.bonus_threshold,
           b.bonus_amount, d.inv_date,
           sum(d.day_credit) OVER (PARTITION BY b.config_bonus_pk ORDER BY d.inv_date) AS credited_at_award
    FROM stage_config_bonus b JOIN daily d
      ON d.recruiter_name = b.employee_name AND d.inv_date BETWEEN b.bonus_start_date AND b.bonus_end_date
    WHERE b.bonus_plan = 'Annual'
), annual AS (
    SELECT config_bonus_pk, employee_name, bonus_start_date, bonus_end_date, bonus_threshold, bonus_amount,
           inv_date AS bonus_date, CAST(credited_at_award AS DECIMAL(38,2)) AS credited_at_award
    FROM running WHERE credited_at_award >= bonus_threshold
    QUALIFY row_number() OVER (PARTITION BY config_bonus_pk ORDER BY inv_date) = 1
), named AS (
    SELECT activity_bonus_recipient AS recipient, activity_bonus_month, count(*) AS mentions
    FROM stage_form_activity
    WHERE activity_bonus_recipient <> '' AND activity_bonus_month IS NOT NULL GROUP BY 1, 2
), activity AS (
    SELECT n.recipient, n.activity_bonus_month, b.config_bonus_pk, b.bonus_amount, n.mentions,
           last_day(n.activity_bonus_month) AS pay_date
    FROM named n JOIN stage_config_bonus b
      ON b.employee_name = n.recipient AND n.activity_bonus_month BETWEEN b.bonus_start_date AND b.bonus_end_date
    WHERE b.bonus_plan = 'Activity'
), tiered AS (
-- version in force on the invoice date that holds the running credit total.
WITH cand AS (
    SELECT c.commission_pk, b.*
    FROM commission c JOIN stage_config_commission b
      ON b.employee_name = c.recruiter_name AND b.effective_from <= c.inv_date
), in_force AS (
    SELECT * FROM cand
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY commission_pk)
), chosen AS (
    SELECT i.commission_pk, i.commission_tier, i.commission_percentage
    FROM in_force i JOIN commission c ON c.commission_pk = i.commission_pk
    WHERE i.lower_amount <= c.total_commission_ytd
      AND (i.higher_amount IS NULL OR c.total_commission_ytd < i.higher_amount)
    QUALIFY row_number() OVER (PARTITION BY i.commission_pk ORDER BY i.source_row_number DESC) = 1
)
SELECT c.commission_pk, c.recruiter_name, c.inv_date, c.total_commission_ytd, ch.commission_tier,
       ch.commission_percentage,
       CAST(round(c.invoice_split_commissions_amount * ch.commission_percentage, 2) AS DECIMAL(38,2)) AS commission_amount
FROM commission c LEFT JOIN chosen ch ON c.commission_pk = ch.commission_pk

)
SELECT 'commission' AS entry_type, t.commission_pk AS entry_key, t.recruiter_name, r.date_paid AS entry_date,
       t.commission_amount AS amount, c.invoice_split_commissions_percent = 1 AS is_valid_split
FROM tiered t
LEFT JOIN (SELECT commission_pk, CASE WHEN day(commission_pay_date) <= 15 THEN CAST(date_trunc('month', commission_pay_date) AS DATE) + 14 ELSE last_day(commission_pay_date) END AS date_paid FROM resolved) r
  ON t.commission_pk = r.commission_pk
LEFT JOIN commission c ON t.commission_pk = c.commission_pk
UNION ALL
SELECT 'annual_bonus', config_bonus_pk, employee_name, bonus_date, CAST(bonus_amount AS DECIMAL(38,2)), NULL FROM annual
UNION ALL
SELECT 'activity_bonus', config_bonus_pk || '|' || strftime(activity_bonus_month, '%Y-%m-%d'), recipient, pay_date,
       CAST(bonus_amount AS DECIMAL(38,2)), NULL FROM activity

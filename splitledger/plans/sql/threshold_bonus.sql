-- uses: commission, stage_config_bonus
-- Annual bonus on the first invoice date the plan-period credit reaches the threshold.
WITH daily AS (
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
)
SELECT * FROM annual

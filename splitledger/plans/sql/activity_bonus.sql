-- uses: stage_form_activity, stage_config_bonus
-- Activity bonus per (recipient, month) with a matching rule in force.
WITH named AS (
    SELECT activity_bonus_recipient AS recipient, activity_bonus_month, count(*) AS mentions
    FROM stage_form_activity
    WHERE activity_bonus_recipient <> '' AND activity_bonus_month IS NOT NULL GROUP BY 1, 2
), activity AS (
    SELECT n.recipient, n.activity_bonus_month, b.config_bonus_pk, b.bonus_amount, n.mentions,
           last_day(n.activity_bonus_month) AS pay_date
    FROM named n JOIN stage_config_bonus b
      ON b.employee_name = n.recipient AND n.activity_bonus_month BETWEEN b.bonus_start_date AND b.bonus_end_date
    WHERE b.bonus_plan = 'Activity'
)
SELECT * FROM activity

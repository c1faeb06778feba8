-- Staged bonus plan rules, values unchanged, numbered by row_id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number FROM config_bonus
)
SELECT md5('config_bonus-' || CAST(source_row_number AS VARCHAR)) AS config_bonus_pk,
       employee_name, employee_email, bonus_plan, bonus_start_date, bonus_end_date,
       bonus_threshold, bonus_amount, effective_from, 'config_bonus' AS source_key, source_row_number
FROM numbered

-- Staged draw rules, values unchanged, numbered by row_id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number FROM config_draw
)
SELECT md5('config_draw-' || CAST(source_row_number AS VARCHAR)) AS config_draw_pk,
       employee_name, employee_email, bonus_plan, draw_start_date, draw_end_date, draw_amount,
       draw_max, balance_owed, note, effective_from, 'config_draw' AS source_key, source_row_number
FROM numbered

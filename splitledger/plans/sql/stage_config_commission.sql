-- Staged commission tier bands, values unchanged, numbered by row_id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number FROM config_commission
)
SELECT md5('config_commission-' || CAST(source_row_number AS VARCHAR)) AS config_commission_pk,
       employee_name, employee_email, commission_tier, lower_amount, higher_amount,
       commission_percentage, effective_from, 'config_commission' AS source_key, source_row_number
FROM numbered

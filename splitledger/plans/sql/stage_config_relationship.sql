-- Staged relationship rows, renamed to recruiter terms, numbered by row_id.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number
    FROM config_commission_relationship
)
SELECT md5('config_commission_relationship-' || CAST(source_row_number AS VARCHAR))
           AS config_commission_relationship_pk,
       primary_employee__name AS primary_recruiter_name,
       primary_employee_email AS primary_recruiter_email,
       secondary_employee_name AS secondary_recruiter_name,
       secondary__employee_email AS secondary_recruiter_email,
       commission_rate, commission_hold_days, effective_from,
       'config_commission_relationship' AS source_key, source_row_number
FROM numbered

-- uses: stage_form_response
-- Invoice detail for 2026 with the relationship rows reduced to one per exact
-- name (latest effective_from, NULL lowest, ties to the latest row).
WITH rel AS (
    SELECT * FROM config_commission_relationship
    QUALIFY row_number() OVER (PARTITION BY primary_employee__name
                               ORDER BY effective_from DESC NULLS LAST, row_id DESC) = 1
), billable AS (
    SELECT *, payment_term_date AS inv_date, payment_term_date + payment_term_number AS inv_due_date
    FROM stage_form_response WHERE invoice_amount IS NOT NULL
), roles AS (
    SELECT *, 'Agreement/Job Order' AS credit_role, agreement_job_order_percentage AS credit_percentage,
           agreement_job_order_recruiter AS recruiter_name FROM billable
    UNION ALL SELECT *, 'Account Manager', account_manager_percentage, account_manager_recruiter FROM billable
    UNION ALL SELECT *, 'Working Candidate', working_candidate_percentage, working_candidate_recruiter FROM billable
    UNION ALL SELECT *, 'Candidate Ownership', candidate_ownership_percentage, candidate_ownership_recruiter FROM billable
    UNION ALL SELECT *, 'Researcher', researcher_percentage, researcher_recruiter FROM billable
), active AS (
    SELECT * FROM roles
    WHERE regexp_matches(recruiter_name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND credit_percentage > 0
), joined AS (
    SELECT a.*, r.primary_employee_email AS recruiter_email
    FROM active a LEFT JOIN rel r ON a.recruiter_name = r.primary_employee__name
)
SELECT md5(form_response_pk || '-' || coalesce(recruiter_email, '_dbt_utils_surrogate_key_null_') || '-' || credit_role)
           AS invoice_detail_pk,
       form_response_pk, job_order_number, client_name, candidate_name, invoice_amount, inv_date,
       inv_due_date, last_modified, recruiter_name, credit_role, credit_percentage,
       CAST(CAST(credit_percentage AS DECIMAL(38,6)) * invoice_amount AS DECIMAL(34,14)) AS credit_amount,
       recruiter_email,
       coalesce(sum(credit_percentage) OVER (PARTITION BY form_response_pk) = 1, false) AS is_valid_split,
       CAST(round(credit_percentage * 100, 1) AS VARCHAR) || '% credit — ' || credit_role AS split_description
FROM joined

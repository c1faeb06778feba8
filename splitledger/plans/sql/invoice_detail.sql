-- Invoice detail for reporting year 2026: one row per billable staged invoice,
-- active credit role and matching relationship row (exact name).
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number FROM form_response
), latest AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY job_order_number
                               ORDER BY "timestamp" DESC NULLS LAST, source_row_number DESC) = 1
), staged AS (
    SELECT md5('form_response-' || CAST(source_row_number AS VARCHAR)) AS form_response_pk,
           *,
           CAST(CAST(billing_percentage_rate AS DECIMAL(38,6)) * candidate_base_salary AS DECIMAL(24,8)) AS invoice_amount,
           CASE WHEN reference_date_for_terms = 'Work Start Date' THEN work_start_date
                WHEN reference_date_for_terms = 'Offer Signature Date' THEN offer_signature_date
           END AS inv_date,
           TRY_CAST(NULLIF(regexp_extract(invoice_payment_terms,
               '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER) AS term_days,
           regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS share_digits
    FROM latest
    WHERE offer_signature_date >= DATE '2026-01-01' AND offer_signature_date < DATE '2027-01-01'
), billable AS (
    SELECT *, inv_date + term_days AS inv_due_date,
           CASE WHEN regexp_matches(share_digits, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                THEN TRY_CAST(TRY_CAST(share_digits AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6))
           END AS ownership_share
    FROM staged WHERE invoice_amount IS NOT NULL
), roles AS (
    SELECT *, 1 AS role_ordinal, 'Agreement/Job Order' AS credit_role,
           agreement_job_order_percentage AS credit_percentage, agreement_job_order_recruiter AS recruiter_name FROM billable
    UNION ALL
    SELECT *, 2, 'Account Manager', account_manager_percentage, account_manager_recruiter FROM billable
    UNION ALL
    SELECT *, 3, 'Working Candidate', working_candidate_percentage, working_candidate_recruiter FROM billable
    UNION ALL
    SELECT *, 4, 'Candidate Ownership', ownership_share, candidate_ownership_recruiter FROM billable
    UNION ALL
    SELECT *, 5, 'Researcher', researcher_percentage, researcher_recruiter FROM billable
), active AS (
    SELECT * FROM roles
    WHERE regexp_matches(recruiter_name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
      AND credit_percentage > 0
), joined AS (
    SELECT a.*, r.primary_employee_email AS recruiter_email
    FROM active a LEFT JOIN config_commission_relationship r ON a.recruiter_name = r.primary_employee__name
)
SELECT
    md5(coalesce(form_response_pk, '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(recruiter_email, '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(credit_role, '_dbt_utils_surrogate_key_null_')) AS invoice_detail_pk,
    form_response_pk, job_order_number, client_name, candidate_name,
    CAST(invoice_amount AS DECIMAL(24,8)) AS invoice_amount, inv_date, inv_due_date,
    "timestamp" AS last_modified, recruiter_name, credit_role, credit_percentage,
    CAST(CAST(credit_percentage AS DECIMAL(38,6)) * invoice_amount AS DECIMAL(34,14)) AS credit_amount,
    recruiter_email,
    coalesce(sum(credit_percentage) OVER (PARTITION BY form_response_pk) = 1, false) AS is_valid_split,
    CAST(round(credit_percentage * 100, 1) AS VARCHAR) || '% credit — ' || credit_role AS split_description
FROM joined

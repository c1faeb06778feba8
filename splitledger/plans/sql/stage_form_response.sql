-- Staged deal submissions for reporting year 2026: newest submission per job
-- order (NULL job orders are one group), then offers signed in 2026.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS source_row_number
    FROM form_response
), latest AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY job_order_number
                               ORDER BY "timestamp" DESC NULLS LAST, source_row_number DESC) = 1
), shares AS (
    SELECT *, regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS share_digits
    FROM latest
    WHERE offer_signature_date >= DATE '2026-01-01' AND offer_signature_date < DATE '2027-01-01'
)
SELECT
    md5('form_response-' || CAST(source_row_number AS VARCHAR)) AS form_response_pk,
    "timestamp" AS last_modified, email_address, job_order_number, client_name,
    new_client_needing_w9 AS is_new_w9, client_billing_address,
    invoice_includes_fee_calculation AS is_fee_calculation, remit_client_billing,
    candidate_name, position_title, client_hiring_manager,
    billing_percentage_rate, candidate_base_salary,
    CAST(CAST(billing_percentage_rate AS DECIMAL(38,6)) * candidate_base_salary AS DECIMAL(24,8)) AS invoice_amount,
    work_start_date, offer_signature_date, invoice_payment_terms,
    TRY_CAST(NULLIF(regexp_extract(invoice_payment_terms,
        '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER) AS payment_term_number,
    CASE WHEN reference_date_for_terms = 'Work Start Date' THEN work_start_date
         WHEN reference_date_for_terms = 'Offer Signature Date' THEN offer_signature_date
    END AS payment_term_date,
    reference_date_for_terms AS invoice_payment_date,
    agreement_job_order_percentage, agreement_job_order_recruiter,
    account_manager_percentage, account_manager_recruiter,
    working_candidate_percentage, working_candidate_recruiter,
    CASE WHEN regexp_matches(share_digits, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN TRY_CAST(TRY_CAST(share_digits AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6))
    END AS candidate_ownership_percentage,
    candidate_ownership_recruiter, researcher_percentage, researcher_recruiter,
    'form_response' AS source_key,
    source_row_number
FROM shares

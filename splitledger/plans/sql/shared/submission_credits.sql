-- Credit rows of every raw submission with an offer date, whether or not it is its job order's newest.
SELECT f.row_id, f."timestamp" AS last_modified, f.job_order_number, CAST(year(f.offer_signature_date) AS INTEGER) AS report_year, f.client_name, f.candidate_name,
       CAST(CAST(f.billing_percentage_rate AS DECIMAL(38,6)) * f.candidate_base_salary AS DECIMAL(24,8)) AS invoice_amount,
       CASE f.reference_date_for_terms WHEN 'Work Start Date' THEN f.work_start_date
                                       WHEN 'Offer Signature Date' THEN f.offer_signature_date END AS inv_date,
       f.invoice_payment_terms, role.ordinal, role.label, role.name AS recruiter_name, role.share
FROM form_response f
CROSS JOIN LATERAL (
    VALUES (1, 'Agreement/Job Order', f.agreement_job_order_recruiter, f.agreement_job_order_percentage),
           (2, 'Account Manager', f.account_manager_recruiter, f.account_manager_percentage),
           (3, 'Working Candidate', f.working_candidate_recruiter, f.working_candidate_percentage),
           (4, 'Candidate Ownership', f.candidate_ownership_recruiter,
            CASE WHEN regexp_matches(regexp_replace(f.candidate_ownership_percentage, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 THEN TRY_CAST(TRY_CAST(regexp_replace(f.candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6)) END),
           (5, 'Researcher', f.researcher_recruiter, f.researcher_percentage)
) AS role(ordinal, label, name, share)
LEFT JOIN config_commission_relationship r ON r.primary_employee__name = role.name
WHERE f.offer_signature_date IS NOT NULL AND f.billing_percentage_rate IS NOT NULL AND f.candidate_base_salary IS NOT NULL
  AND role.share > 0
  AND regexp_matches(role.name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')

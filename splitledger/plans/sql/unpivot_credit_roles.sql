-- uses: stage_form_response
-- Five role rows per billable staged invoice, nothing filtered.
SELECT form_response_pk, job_order_number, 1 AS role_ordinal, 'Agreement/Job Order' AS credit_role,
       agreement_job_order_recruiter AS recruiter_name, agreement_job_order_percentage AS credit_percentage
FROM stage_form_response WHERE invoice_amount IS NOT NULL
UNION ALL
SELECT form_response_pk, job_order_number, 2, 'Account Manager', account_manager_recruiter, account_manager_percentage
FROM stage_form_response WHERE invoice_amount IS NOT NULL
UNION ALL
SELECT form_response_pk, job_order_number, 3, 'Working Candidate', working_candidate_recruiter, working_candidate_percentage
FROM stage_form_response WHERE invoice_amount IS NOT NULL
UNION ALL
SELECT form_response_pk, job_order_number, 4, 'Candidate Ownership', candidate_ownership_recruiter, candidate_ownership_percentage
FROM stage_form_response WHERE invoice_amount IS NOT NULL
UNION ALL
SELECT form_response_pk, job_order_number, 5, 'Researcher', researcher_recruiter, researcher_percentage
FROM stage_form_response WHERE invoice_amount IS NOT NULL

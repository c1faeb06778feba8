-- Per job order: submissions, time span, exact repeats, amount and split versions
-- (NULLs count as values).
SELECT job_order_number, count(*) AS submissions, min("timestamp") AS first_submitted,
       max("timestamp") AS last_submitted,
       count(*) - count(DISTINCT row("timestamp", email_address, job_order_number, client_name, new_client_needing_w9, client_billing_address, invoice_includes_fee_calculation, remit_client_billing, candidate_name, position_title, client_hiring_manager, billing_percentage_rate, candidate_base_salary, work_start_date, offer_signature_date, invoice_payment_terms, reference_date_for_terms, agreement_job_order_percentage, agreement_job_order_recruiter, account_manager_percentage, account_manager_recruiter, working_candidate_percentage, working_candidate_recruiter, candidate_ownership_percentage, candidate_ownership_recruiter, researcher_percentage, researcher_recruiter)) AS exact_repeats,
       count(DISTINCT row(CAST(billing_percentage_rate AS DECIMAL(38,6)) * candidate_base_salary)) AS amount_versions,
       count(DISTINCT row(agreement_job_order_percentage, agreement_job_order_recruiter, account_manager_percentage, account_manager_recruiter, working_candidate_percentage, working_candidate_recruiter, candidate_ownership_percentage, candidate_ownership_recruiter, researcher_percentage, researcher_recruiter)) AS split_versions
FROM form_response GROUP BY job_order_number

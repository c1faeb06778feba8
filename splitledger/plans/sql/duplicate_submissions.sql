-- Groups of raw submissions equal in every column but row_id (NULL = NULL).
SELECT min(row_id) AS first_row_id, job_order_number, "timestamp" AS last_modified,
       count(*) AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM form_response
GROUP BY "timestamp", email_address, job_order_number, client_name, new_client_needing_w9, client_billing_address, invoice_includes_fee_calculation, remit_client_billing, candidate_name, position_title, client_hiring_manager, billing_percentage_rate, candidate_base_salary, work_start_date, offer_signature_date, invoice_payment_terms, reference_date_for_terms, agreement_job_order_percentage, agreement_job_order_recruiter, account_manager_percentage, account_manager_recruiter, working_candidate_percentage, working_candidate_recruiter, candidate_ownership_percentage, candidate_ownership_recruiter, researcher_percentage, researcher_recruiter
HAVING count(*) > 1

-- Rows and NULL counts of every raw column of the seven exports.
SELECT 'form_response' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'timestamp' AS column_name, count(*) AS "rows", count(*) - count("timestamp") AS nulls, CAST(count(*) - count("timestamp") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'email_address' AS column_name, count(*) AS "rows", count(*) - count("email_address") AS nulls, CAST(count(*) - count("email_address") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'job_order_number' AS column_name, count(*) AS "rows", count(*) - count("job_order_number") AS nulls, CAST(count(*) - count("job_order_number") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'client_name' AS column_name, count(*) AS "rows", count(*) - count("client_name") AS nulls, CAST(count(*) - count("client_name") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'new_client_needing_w9' AS column_name, count(*) AS "rows", count(*) - count("new_client_needing_w9") AS nulls, CAST(count(*) - count("new_client_needing_w9") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'client_billing_address' AS column_name, count(*) AS "rows", count(*) - count("client_billing_address") AS nulls, CAST(count(*) - count("client_billing_address") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'invoice_includes_fee_calculation' AS column_name, count(*) AS "rows", count(*) - count("invoice_includes_fee_calculation") AS nulls, CAST(count(*) - count("invoice_includes_fee_calculation") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'remit_client_billing' AS column_name, count(*) AS "rows", count(*) - count("remit_client_billing") AS nulls, CAST(count(*) - count("remit_client_billing") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'candidate_name' AS column_name, count(*) AS "rows", count(*) - count("candidate_name") AS nulls, CAST(count(*) - count("candidate_name") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'position_title' AS column_name, count(*) AS "rows", count(*) - count("position_title") AS nulls, CAST(count(*) - count("position_title") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'client_hiring_manager' AS column_name, count(*) AS "rows", count(*) - count("client_hiring_manager") AS nulls, CAST(count(*) - count("client_hiring_manager") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'billing_percentage_rate' AS column_name, count(*) AS "rows", count(*) - count("billing_percentage_rate") AS nulls, CAST(count(*) - count("billing_percentage_rate") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'candidate_base_salary' AS column_name, count(*) AS "rows", count(*) - count("candidate_base_salary") AS nulls, CAST(count(*) - count("candidate_base_salary") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'work_start_date' AS column_name, count(*) AS "rows", count(*) - count("work_start_date") AS nulls, CAST(count(*) - count("work_start_date") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'offer_signature_date' AS column_name, count(*) AS "rows", count(*) - count("offer_signature_date") AS nulls, CAST(count(*) - count("offer_signature_date") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'invoice_payment_terms' AS column_name, count(*) AS "rows", count(*) - count("invoice_payment_terms") AS nulls, CAST(count(*) - count("invoice_payment_terms") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'reference_date_for_terms' AS column_name, count(*) AS "rows", count(*) - count("reference_date_for_terms") AS nulls, CAST(count(*) - count("reference_date_for_terms") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'agreement_job_order_percentage' AS column_name, count(*) AS "rows", count(*) - count("agreement_job_order_percentage") AS nulls, CAST(count(*) - count("agreement_job_order_percentage") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'agreement_job_order_recruiter' AS column_name, count(*) AS "rows", count(*) - count("agreement_job_order_recruiter") AS nulls, CAST(count(*) - count("agreement_job_order_recruiter") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'account_manager_percentage' AS column_name, count(*) AS "rows", count(*) - count("account_manager_percentage") AS nulls, CAST(count(*) - count("account_manager_percentage") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'account_manager_recruiter' AS column_name, count(*) AS "rows", count(*) - count("account_manager_recruiter") AS nulls, CAST(count(*) - count("account_manager_recruiter") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'working_candidate_percentage' AS column_name, count(*) AS "rows", count(*) - count("working_candidate_percentage") AS nulls, CAST(count(*) - count("working_candidate_percentage") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'working_candidate_recruiter' AS column_name, count(*) AS "rows", count(*) - count("working_candidate_recruiter") AS nulls, CAST(count(*) - count("working_candidate_recruiter") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'candidate_ownership_percentage' AS column_name, count(*) AS "rows", count(*) - count("candidate_ownership_percentage") AS nulls, CAST(count(*) - count("candidate_ownership_percentage") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'candidate_ownership_recruiter' AS column_name, count(*) AS "rows", count(*) - count("candidate_ownership_recruiter") AS nulls, CAST(count(*) - count("candidate_ownership_recruiter") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'researcher_percentage' AS column_name, count(*) AS "rows", count(*) - count("researcher_percentage") AS nulls, CAST(count(*) - count("researcher_percentage") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_response' AS table_name, 'researcher_recruiter' AS column_name, count(*) AS "rows", count(*) - count("researcher_recruiter") AS nulls, CAST(count(*) - count("researcher_recruiter") AS DOUBLE) / count(*) AS null_fraction FROM form_response
UNION ALL
SELECT 'form_activity' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM form_activity
UNION ALL
SELECT 'form_activity' AS table_name, 'timestamp' AS column_name, count(*) AS "rows", count(*) - count("timestamp") AS nulls, CAST(count(*) - count("timestamp") AS DOUBLE) / count(*) AS null_fraction FROM form_activity
UNION ALL
SELECT 'form_activity' AS table_name, 'email_address' AS column_name, count(*) AS "rows", count(*) - count("email_address") AS nulls, CAST(count(*) - count("email_address") AS DOUBLE) / count(*) AS null_fraction FROM form_activity
UNION ALL
SELECT 'form_activity' AS table_name, 'activity_bonus_month' AS column_name, count(*) AS "rows", count(*) - count("activity_bonus_month") AS nulls, CAST(count(*) - count("activity_bonus_month") AS DOUBLE) / count(*) AS null_fraction FROM form_activity
UNION ALL
SELECT 'form_activity' AS table_name, 'activity_bonus_recipient_s__' AS column_name, count(*) AS "rows", count(*) - count("activity_bonus_recipient_s__") AS nulls, CAST(count(*) - count("activity_bonus_recipient_s__") AS DOUBLE) / count(*) AS null_fraction FROM form_activity
UNION ALL
SELECT 'form_payment' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM form_payment
UNION ALL
SELECT 'form_payment' AS table_name, 'Job_Order_Number' AS column_name, count(*) AS "rows", count(*) - count("Job_Order_Number") AS nulls, CAST(count(*) - count("Job_Order_Number") AS DOUBLE) / count(*) AS null_fraction FROM form_payment
UNION ALL
SELECT 'form_payment' AS table_name, 'Payment_Received_Date' AS column_name, count(*) AS "rows", count(*) - count("Payment_Received_Date") AS nulls, CAST(count(*) - count("Payment_Received_Date") AS DOUBLE) / count(*) AS null_fraction FROM form_payment
UNION ALL
SELECT 'form_payment' AS table_name, 'Employee__Name' AS column_name, count(*) AS "rows", count(*) - count("Employee__Name") AS nulls, CAST(count(*) - count("Employee__Name") AS DOUBLE) / count(*) AS null_fraction FROM form_payment
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'primary_employee__name' AS column_name, count(*) AS "rows", count(*) - count("primary_employee__name") AS nulls, CAST(count(*) - count("primary_employee__name") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'primary_employee_email' AS column_name, count(*) AS "rows", count(*) - count("primary_employee_email") AS nulls, CAST(count(*) - count("primary_employee_email") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'secondary_employee_name' AS column_name, count(*) AS "rows", count(*) - count("secondary_employee_name") AS nulls, CAST(count(*) - count("secondary_employee_name") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'secondary__employee_email' AS column_name, count(*) AS "rows", count(*) - count("secondary__employee_email") AS nulls, CAST(count(*) - count("secondary__employee_email") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'commission_rate' AS column_name, count(*) AS "rows", count(*) - count("commission_rate") AS nulls, CAST(count(*) - count("commission_rate") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'commission_hold_days' AS column_name, count(*) AS "rows", count(*) - count("commission_hold_days") AS nulls, CAST(count(*) - count("commission_hold_days") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission_relationship' AS table_name, 'effective_from' AS column_name, count(*) AS "rows", count(*) - count("effective_from") AS nulls, CAST(count(*) - count("effective_from") AS DOUBLE) / count(*) AS null_fraction FROM config_commission_relationship
UNION ALL
SELECT 'config_commission' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'employee_name' AS column_name, count(*) AS "rows", count(*) - count("employee_name") AS nulls, CAST(count(*) - count("employee_name") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'employee_email' AS column_name, count(*) AS "rows", count(*) - count("employee_email") AS nulls, CAST(count(*) - count("employee_email") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'commission_tier' AS column_name, count(*) AS "rows", count(*) - count("commission_tier") AS nulls, CAST(count(*) - count("commission_tier") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'lower_amount' AS column_name, count(*) AS "rows", count(*) - count("lower_amount") AS nulls, CAST(count(*) - count("lower_amount") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'higher_amount' AS column_name, count(*) AS "rows", count(*) - count("higher_amount") AS nulls, CAST(count(*) - count("higher_amount") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'commission_percentage' AS column_name, count(*) AS "rows", count(*) - count("commission_percentage") AS nulls, CAST(count(*) - count("commission_percentage") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_commission' AS table_name, 'effective_from' AS column_name, count(*) AS "rows", count(*) - count("effective_from") AS nulls, CAST(count(*) - count("effective_from") AS DOUBLE) / count(*) AS null_fraction FROM config_commission
UNION ALL
SELECT 'config_bonus' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'employee_name' AS column_name, count(*) AS "rows", count(*) - count("employee_name") AS nulls, CAST(count(*) - count("employee_name") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'employee_email' AS column_name, count(*) AS "rows", count(*) - count("employee_email") AS nulls, CAST(count(*) - count("employee_email") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'bonus_plan' AS column_name, count(*) AS "rows", count(*) - count("bonus_plan") AS nulls, CAST(count(*) - count("bonus_plan") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'bonus_start_date' AS column_name, count(*) AS "rows", count(*) - count("bonus_start_date") AS nulls, CAST(count(*) - count("bonus_start_date") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'bonus_end_date' AS column_name, count(*) AS "rows", count(*) - count("bonus_end_date") AS nulls, CAST(count(*) - count("bonus_end_date") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'bonus_threshold' AS column_name, count(*) AS "rows", count(*) - count("bonus_threshold") AS nulls, CAST(count(*) - count("bonus_threshold") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'bonus_amount' AS column_name, count(*) AS "rows", count(*) - count("bonus_amount") AS nulls, CAST(count(*) - count("bonus_amount") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_bonus' AS table_name, 'effective_from' AS column_name, count(*) AS "rows", count(*) - count("effective_from") AS nulls, CAST(count(*) - count("effective_from") AS DOUBLE) / count(*) AS null_fraction FROM config_bonus
UNION ALL
SELECT 'config_draw' AS table_name, 'row_id' AS column_name, count(*) AS "rows", count(*) - count("row_id") AS nulls, CAST(count(*) - count("row_id") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'employee_name' AS column_name, count(*) AS "rows", count(*) - count("employee_name") AS nulls, CAST(count(*) - count("employee_name") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'employee_email' AS column_name, count(*) AS "rows", count(*) - count("employee_email") AS nulls, CAST(count(*) - count("employee_email") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'bonus_plan' AS column_name, count(*) AS "rows", count(*) - count("bonus_plan") AS nulls, CAST(count(*) - count("bonus_plan") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'draw_start_date' AS column_name, count(*) AS "rows", count(*) - count("draw_start_date") AS nulls, CAST(count(*) - count("draw_start_date") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'draw_end_date' AS column_name, count(*) AS "rows", count(*) - count("draw_end_date") AS nulls, CAST(count(*) - count("draw_end_date") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'draw_amount' AS column_name, count(*) AS "rows", count(*) - count("draw_amount") AS nulls, CAST(count(*) - count("draw_amount") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'draw_max' AS column_name, count(*) AS "rows", count(*) - count("draw_max") AS nulls, CAST(count(*) - count("draw_max") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'balance_owed' AS column_name, count(*) AS "rows", count(*) - count("balance_owed") AS nulls, CAST(count(*) - count("balance_owed") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'note' AS column_name, count(*) AS "rows", count(*) - count("note") AS nulls, CAST(count(*) - count("note") AS DOUBLE) / count(*) AS null_fraction FROM config_draw
UNION ALL
SELECT 'config_draw' AS table_name, 'effective_from' AS column_name, count(*) AS "rows", count(*) - count("effective_from") AS nulls, CAST(count(*) - count("effective_from") AS DOUBLE) / count(*) AS null_fraction FROM config_draw

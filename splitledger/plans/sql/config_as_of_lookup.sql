-- uses: stage_form_response, stage_config_relationship
-- Each active credit's email from the relationship row in force on its invoice date.
WITH intervals AS (
    SELECT config_commission_relationship_pk, primary_recruiter_name, primary_recruiter_email,
           effective_from AS valid_from,
           CASE WHEN effective_from IS NOT NULL THEN (
               SELECT min(o.effective_from) FROM stage_config_relationship o
               WHERE o.primary_recruiter_name = r.primary_recruiter_name AND o.effective_from > r.effective_from)
           END AS valid_to,
           coalesce(effective_from IS NOT NULL AND (
               SELECT count(*) FROM stage_config_relationship o
               WHERE o.primary_recruiter_name = r.primary_recruiter_name AND o.effective_from = r.effective_from) > 1,
               false) AS conflict,
           source_row_number
    FROM stage_config_relationship r
), billable AS (
    SELECT *, payment_term_date AS inv_date FROM stage_form_response WHERE invoice_amount IS NOT NULL
), roles AS (
    SELECT form_response_pk, inv_date, invoice_amount, 'Agreement/Job Order' AS credit_role,
           agreement_job_order_percentage AS credit_percentage, agreement_job_order_recruiter AS recruiter_name FROM billable
    UNION ALL SELECT form_response_pk, inv_date, invoice_amount, 'Account Manager', account_manager_percentage, account_manager_recruiter FROM billable
    UNION ALL SELECT form_response_pk, inv_date, invoice_amount, 'Working Candidate', working_candidate_percentage, working_candidate_recruiter FROM billable
    UNION ALL SELECT form_response_pk, inv_date, invoice_amount, 'Candidate Ownership', candidate_ownership_percentage, candidate_ownership_recruiter FROM billable
    UNION ALL SELECT form_response_pk, inv_date, invoice_amount, 'Researcher', researcher_percentage, researcher_recruiter FROM billable
), active AS (
    SELECT * FROM roles
    WHERE regexp_matches(recruiter_name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
      AND credit_percentage > 0
), chosen AS (
    SELECT a.form_response_pk, a.credit_role, i.primary_recruiter_email, i.config_commission_relationship_pk
    FROM active a JOIN intervals i
      ON i.primary_recruiter_name = a.recruiter_name AND i.valid_from IS NOT NULL
     AND (a.inv_date IS NULL OR (i.valid_from <= a.inv_date AND (i.valid_to IS NULL OR a.inv_date < i.valid_to)))
    QUALIFY row_number() OVER (PARTITION BY a.form_response_pk, a.credit_role
                               ORDER BY CASE WHEN a.inv_date IS NULL THEN i.valid_from END DESC NULLS LAST,
                                        i.source_row_number DESC) = 1
)
SELECT a.form_response_pk, a.credit_role, a.recruiter_name, a.inv_date,
       CAST(CAST(a.credit_percentage AS DECIMAL(38,6)) * a.invoice_amount AS DECIMAL(34,14)) AS credit_amount,
       c.primary_recruiter_email AS recruiter_email, c.config_commission_relationship_pk
FROM active a LEFT JOIN chosen c ON a.form_response_pk = c.form_response_pk AND a.credit_role = c.credit_role

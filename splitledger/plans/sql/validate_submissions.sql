-- Raw submissions breaking at least one rule, with sorted issue labels.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_matches(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(TRY_CAST(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6)) END AS own_share FROM form_response
), totals AS (
    SELECT *, list_sum(list_filter([CASE WHEN regexp_matches(agreement_job_order_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND agreement_job_order_percentage > 0 THEN agreement_job_order_percentage END , CASE WHEN regexp_matches(account_manager_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND account_manager_percentage > 0 THEN account_manager_percentage END , CASE WHEN regexp_matches(working_candidate_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND working_candidate_percentage > 0 THEN working_candidate_percentage END , CASE WHEN regexp_matches(candidate_ownership_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND own_share > 0 THEN own_share END , CASE WHEN regexp_matches(researcher_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND researcher_percentage > 0 THEN researcher_percentage END], lambda x: x IS NOT NULL)) AS active_total,
           len(list_filter([CASE WHEN regexp_matches(agreement_job_order_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND agreement_job_order_percentage > 0 THEN agreement_job_order_percentage END , CASE WHEN regexp_matches(account_manager_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND account_manager_percentage > 0 THEN account_manager_percentage END , CASE WHEN regexp_matches(working_candidate_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND working_candidate_percentage > 0 THEN working_candidate_percentage END , CASE WHEN regexp_matches(candidate_ownership_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND own_share > 0 THEN own_share END , CASE WHEN regexp_matches(researcher_recruiter, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AND researcher_percentage > 0 THEN researcher_percentage END], lambda x: x IS NOT NULL)) AS active_n
    FROM parsed
), labels AS (
    SELECT row_id, job_order_number, list_sort(list_filter([
        CASE WHEN job_order_number IS NULL THEN 'no_job_order' END,
        CASE WHEN billing_percentage_rate IS NULL OR candidate_base_salary IS NULL THEN 'no_amount' END,
        CASE WHEN billing_percentage_rate <= 0 OR billing_percentage_rate > 1 THEN 'rate_out_of_range' END,
        CASE WHEN NOT coalesce(reference_date_for_terms IN ('Work Start Date', 'Offer Signature Date'), false) THEN 'unknown_anchor' END,
        CASE WHEN TRY_CAST(NULLIF(regexp_extract(invoice_payment_terms, '(^|[^\p{L}\p{Nd}_])([0-9]+)([^\p{L}\p{Nd}_]|$)', 2), '') AS INTEGER) IS NULL THEN 'no_term_days' END,
        CASE WHEN candidate_ownership_percentage IS NOT NULL AND own_share IS NULL THEN 'unreadable_share' END,
        CASE WHEN work_start_date < offer_signature_date THEN 'start_before_offer' END,
        CASE WHEN active_n = 0 OR active_total <> 1 THEN 'split_not_100' END
    ], lambda x: x IS NOT NULL)) AS issues
    FROM totals
)
SELECT row_id, job_order_number, issues, CAST(len(issues) AS INTEGER) AS issue_count FROM labels WHERE len(issues) > 0

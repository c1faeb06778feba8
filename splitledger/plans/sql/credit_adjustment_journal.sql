-- uses: submission_credits
-- Differences between the credits of a job order's successive submissions.
WITH versions AS (
    SELECT row_id, job_order_number, "timestamp" AS last_modified,
           lag(row_id) OVER (PARTITION BY job_order_number ORDER BY "timestamp" ASC NULLS FIRST, row_id) AS previous
    FROM form_response
), credits AS (
    SELECT row_id, report_year, recruiter_name,
           CAST(round(sum(CAST(CAST(share AS DECIMAL(38,6)) * invoice_amount AS DECIMAL(34,14))), 2) AS DECIMAL(38,2)) AS credit
    FROM submission_credits GROUP BY ALL
), touched AS (
    SELECT v.*, c.report_year, c.recruiter_name FROM versions v JOIN credits c ON c.row_id IN (v.row_id, v.previous)
    GROUP BY ALL
)
SELECT t.row_id, t.report_year, t.recruiter_name, t.job_order_number, t.last_modified,
       CAST(coalesce(b.credit, 0) AS DECIMAL(38,2)) AS credited_before, CAST(coalesce(a.credit, 0) AS DECIMAL(38,2)) AS credited_after,
       CAST(coalesce(a.credit, 0) - coalesce(b.credit, 0) AS DECIMAL(38,2)) AS adjustment
FROM touched t
LEFT JOIN credits a ON a.row_id = t.row_id AND a.report_year = t.report_year AND a.recruiter_name = t.recruiter_name
LEFT JOIN credits b ON b.row_id = t.previous AND b.report_year = t.report_year AND b.recruiter_name = t.recruiter_name
WHERE coalesce(a.credit, 0) <> coalesce(b.credit, 0)

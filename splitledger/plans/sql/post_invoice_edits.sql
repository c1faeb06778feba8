-- Job orders whose newest submission came after the invoice date it defines.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY job_order_number) AS submissions,
           row_number() OVER (PARTITION BY job_order_number ORDER BY "timestamp" DESC NULLS LAST, row_id DESC) AS r
    FROM form_response WHERE job_order_number IS NOT NULL
), latest AS (
    SELECT job_order_number, row_id, CASE WHEN reference_date_for_terms = 'Work Start Date' THEN work_start_date WHEN reference_date_for_terms = 'Offer Signature Date' THEN offer_signature_date END AS inv_date, "timestamp" AS last_modified, submissions
    FROM counted WHERE r = 1
)
SELECT job_order_number, row_id, inv_date, last_modified,
       CAST(date_diff('day', inv_date, CAST(last_modified AS DATE)) AS INTEGER) AS days_after, submissions
FROM latest
WHERE inv_date IS NOT NULL AND last_modified IS NOT NULL AND CAST(last_modified AS DATE) > inv_date

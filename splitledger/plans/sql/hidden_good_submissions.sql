-- Job orders (2026) whose newest submission is unusable while an older one is usable.
WITH flagged AS (
    SELECT job_order_number, row_id, "timestamp",
           coalesce(offer_signature_date >= DATE '2026-01-01' AND offer_signature_date < DATE '2027-01-01', false) AS in_year,
           (CAST(billing_percentage_rate AS DECIMAL(38,6)) * candidate_base_salary) IS NOT NULL AS has_amount
    FROM form_response WHERE job_order_number IS NOT NULL
), newest AS (
    SELECT * FROM flagged
    QUALIFY row_number() OVER (PARTITION BY job_order_number ORDER BY "timestamp" DESC NULLS LAST, row_id DESC) = 1
), usable AS (
    SELECT * FROM flagged WHERE in_year AND has_amount
    QUALIFY row_number() OVER (PARTITION BY job_order_number ORDER BY "timestamp" DESC NULLS LAST, row_id DESC) = 1
)
SELECT n.job_order_number, n.row_id AS newest_row_id, u.row_id AS usable_row_id,
       CASE WHEN NOT n.in_year THEN 'offer_year' ELSE 'no_amount' END AS reason
FROM newest n JOIN usable u ON n.job_order_number = u.job_order_number
WHERE NOT (n.in_year AND n.has_amount)

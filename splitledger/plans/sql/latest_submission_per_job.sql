-- Newest submission per job order over the whole log (NULL job orders one group).
WITH ranked AS (
    SELECT job_order_number, row_id, "timestamp",
           row_number() OVER (PARTITION BY job_order_number ORDER BY "timestamp" DESC NULLS LAST, row_id DESC) AS r,
           count(*) OVER (PARTITION BY job_order_number) AS submissions
    FROM form_response
)
SELECT job_order_number, row_id, "timestamp" AS last_modified, submissions FROM ranked WHERE r = 1

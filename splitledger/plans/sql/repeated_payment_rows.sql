-- Payment row_ids delivered more than once, and whether all copies agree.
WITH versions AS (
    SELECT row_id, Job_Order_Number, Payment_Received_Date, Employee__Name, count(*) AS n
    FROM form_payment GROUP BY ALL
)
SELECT row_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical,
       CASE WHEN count(*) = 1 THEN any_value(Job_Order_Number) END AS job_order_number
FROM versions GROUP BY row_id HAVING sum(n) > 1

-- uses: commission
-- Pay cycle start, pay date and next pay date of each commission row's invoice date.
SELECT commission_pk, recruiter_name, inv_date, CASE WHEN day(inv_date) <= 15 THEN CAST(date_trunc('month', inv_date) AS DATE) ELSE CAST(date_trunc('month', inv_date) AS DATE) + 15 END AS pay_cycle_start,
       CASE WHEN day(inv_date) <= 15 THEN CAST(date_trunc('month', inv_date) AS DATE) + 14 ELSE last_day(inv_date) END AS pay_date, CASE WHEN day(inv_date) < 15 THEN CAST(date_trunc('month', inv_date) AS DATE) + 14 WHEN inv_date < last_day(inv_date) THEN last_day(inv_date) ELSE CAST(date_trunc('month', inv_date + INTERVAL 1 MONTH) AS DATE) + 14 END AS next_pay_date
FROM commission

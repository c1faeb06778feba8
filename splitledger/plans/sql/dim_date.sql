-- Calendar days over the full years of the submissions' offer and work-start
-- dates, with calendar attributes, retail fiscal periods and semi-monthly pay cycles.
WITH bounds AS (
    SELECT make_date(year(min(least(offer_signature_date, work_start_date))), 1, 1) AS lo,
           make_date(year(max(greatest(offer_signature_date, work_start_date))), 12, 31) AS hi
    FROM form_response
), days AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM bounds WHERE lo IS NOT NULL
), fiscal AS (
    SELECT d, CAST(date_diff('day', (CASE WHEN d > (make_date(CAST(year(d) AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(d) AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) THEN (make_date(CAST(year(d) AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(d) AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) + 1 ELSE (make_date(CAST(year(d) - 1 AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(d) - 1 AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) + 1 END), d) // 7 + 1 AS INTEGER) AS wk FROM days
), fq AS (
    SELECT *, least((wk - 1) // 13, 3) + 1 AS qtr FROM fiscal
), fp AS (
    SELECT *, CASE WHEN wk - (qtr - 1) * 13 <= 4 THEN 1 WHEN wk - (qtr - 1) * 13 <= 9 THEN 2 ELSE 3 END AS poq FROM fq
)
SELECT d AS date_day, CAST(d - 1 AS DATE) AS prior_date_day, CAST(d + 1 AS DATE) AS next_date_day,
       CAST(d - INTERVAL 1 YEAR AS DATE) AS prior_year_date_day, CAST(d - 364 AS DATE) AS prior_year_over_year_date_day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(isodow(d) AS INTEGER) AS day_of_week_iso,
       strftime(d, '%A') AS day_of_week_name, strftime(d, '%a') AS day_of_week_name_short,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date, CAST(CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) + 6 AS DATE) AS week_end_date,
       CAST(CAST(d - 364 AS DATE) - CAST(dayofweek(CAST(d - 364 AS DATE)) AS INTEGER) AS DATE) AS prior_year_week_start_date,
       CAST(CAST(CAST(d - 364 AS DATE) - CAST(dayofweek(CAST(d - 364 AS DATE)) AS INTEGER) AS DATE) + 6 AS DATE) AS prior_year_week_end_date,
       CAST(floor((dayofyear(d) - (dayofweek(d) + 1) + 6) / 7) + 1 AS INTEGER) AS week_of_year,
       CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS iso_week_start_date, CAST(CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) + 6 AS DATE) AS iso_week_end_date,
       CAST(CAST(d - 364 AS DATE) - CAST(isodow(CAST(d - 364 AS DATE)) - 1 AS INTEGER) AS DATE) AS prior_year_iso_week_start_date,
       CAST(CAST(CAST(d - 364 AS DATE) - CAST(isodow(CAST(d - 364 AS DATE)) - 1 AS INTEGER) AS DATE) + 6 AS DATE) AS prior_year_iso_week_end_date,
       CAST(weekofyear(d) AS INTEGER) AS iso_week_of_year,
       CAST(month(d) AS INTEGER) AS month_of_year, strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_name_short,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, last_day(d) AS month_end_date,
       CAST(date_trunc('month', d - INTERVAL 1 YEAR) AS DATE) AS prior_year_month_start_date,
       last_day(CAST(d - INTERVAL 1 YEAR AS DATE)) AS prior_year_month_end_date,
       CAST(quarter(d) AS INTEGER) AS quarter_of_year, CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       CAST(year(d) AS INTEGER) AS year_number, CAST(date_trunc('year', d) AS DATE) AS year_start_date,
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end_date,
       wk AS fiscal_week_of_year,
       CAST(wk - (qtr - 1) * 13 - CASE poq WHEN 1 THEN 1 WHEN 2 THEN 5 ELSE 10 END + 1 AS INTEGER) AS fiscal_week_of_period,
       CAST((qtr - 1) * 3 + poq AS INTEGER) AS fiscal_period_number, CAST(qtr AS INTEGER) AS fiscal_quarter_number,
       CAST(poq AS INTEGER) AS fiscal_period_of_quarter,
       CASE WHEN day(d) <= 15 THEN CAST(date_trunc('month', d) AS DATE) + 14 ELSE last_day(d) END AS pay_date, CASE WHEN day(d) <= 15 THEN CAST(date_trunc('month', d) AS DATE) ELSE CAST(date_trunc('month', d) AS DATE) + 15 END AS pay_cycle_start, CASE WHEN day(d) <= 15 THEN CAST(date_trunc('month', d) AS DATE) + 14 ELSE last_day(d) END AS pay_cycle_end,
       CASE WHEN day(d) < 15 THEN CAST(date_trunc('month', d) AS DATE) + 14 WHEN d < last_day(d) THEN last_day(d) ELSE CAST(date_trunc('month', d + INTERVAL 1 MONTH) AS DATE) + 14 END AS next_pay_date
FROM fp

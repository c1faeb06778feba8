-- uses: commission
-- Retail 4-5-4 fiscal week, period and quarter of each invoice date (year ends
-- on the Saturday in 28 January - 3 February; weeks start on Sunday).
WITH w AS (
    SELECT commission_pk, inv_date,
           CAST(date_diff('day', (CASE WHEN inv_date > (make_date(CAST(year(inv_date) AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(inv_date) AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) THEN (make_date(CAST(year(inv_date) AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(inv_date) AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) + 1 ELSE (make_date(CAST(year(inv_date) - 1 AS BIGINT), 1, 28) + CAST((6 - dayofweek(make_date(CAST(year(inv_date) - 1 AS BIGINT), 1, 28)) + 7) % 7 AS INTEGER)) + 1 END), inv_date) // 7 + 1 AS INTEGER) AS wk
    FROM commission
), q AS (
    SELECT *, CASE WHEN wk IS NOT NULL THEN least((wk - 1) // 13, 3) + 1 END AS qtr FROM w
), p AS (
    SELECT *, CASE WHEN wk IS NULL THEN NULL WHEN wk - (qtr - 1) * 13 <= 4 THEN 1 WHEN wk - (qtr - 1) * 13 <= 9 THEN 2 ELSE 3 END AS poq FROM q
)
SELECT commission_pk, inv_date, wk AS fiscal_week_of_year, CAST((qtr - 1) * 3 + poq AS INTEGER) AS fiscal_period_number,
       CAST(qtr AS INTEGER) AS fiscal_quarter_number, CAST(poq AS INTEGER) AS fiscal_period_of_quarter
FROM p

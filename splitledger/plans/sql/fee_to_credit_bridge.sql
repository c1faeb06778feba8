-- uses: submission_credits
-- Submissions, fees and credits per offer year and the first outcome that applies.
WITH rolled AS (
    SELECT row_id, recruiter_name, sum(share) AS share,
           round(sum(CAST(CAST(share AS DECIMAL(38,6)) * invoice_amount AS DECIMAL(34,14))), 2) AS credit
    FROM submission_credits GROUP BY ALL
), credited AS (
    SELECT row_id, sum(share) AS share, sum(credit) AS credit FROM rolled GROUP BY row_id
), judged AS (
    SELECT f.offer_signature_date, CAST(f.billing_percentage_rate AS DECIMAL(38,6)) * f.candidate_base_salary AS fee, c.share, c.credit,
           row_number() OVER (PARTITION BY f.job_order_number ORDER BY f."timestamp" DESC NULLS LAST, f.row_id DESC) = 1 AS newest
    FROM form_response f LEFT JOIN credited c ON c.row_id = f.row_id
)
SELECT CAST(year(offer_signature_date) AS INTEGER) AS offer_year,
       CASE WHEN NOT newest THEN 'superseded' WHEN offer_signature_date IS NULL THEN 'no_offer_date' WHEN fee IS NULL THEN 'no_amount'
            WHEN share IS NULL THEN 'no_recruiter' WHEN share <> 1 THEN 'invalid_split' ELSE 'credited' END AS outcome,
       count(*) AS submissions, CAST(round(coalesce(sum(fee), 0), 2) AS DECIMAL(38,2)) AS fees,
       CAST(coalesce(sum(credit) FILTER (newest), 0) AS DECIMAL(38,2)) AS credited
FROM judged GROUP BY ALL

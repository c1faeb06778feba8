-- uses: commission, stage_config_commission
-- Tier and rate of each commission row: the band of the newest configuration
-- version in force on the invoice date that holds the running credit total.
WITH cand AS (
    SELECT c.commission_pk, b.*
    FROM commission c JOIN stage_config_commission b
      ON b.employee_name = c.recruiter_name AND b.effective_from <= c.inv_date
), in_force AS (
    SELECT * FROM cand
    QUALIFY effective_from = max(effective_from) OVER (PARTITION BY commission_pk)
), chosen AS (
    SELECT i.commission_pk, i.commission_tier, i.commission_percentage
    FROM in_force i JOIN commission c ON c.commission_pk = i.commission_pk
    WHERE i.lower_amount <= c.total_commission_ytd
      AND (i.higher_amount IS NULL OR c.total_commission_ytd < i.higher_amount)
    QUALIFY row_number() OVER (PARTITION BY i.commission_pk ORDER BY i.source_row_number DESC) = 1
)
SELECT c.commission_pk, c.recruiter_name, c.inv_date, c.total_commission_ytd, ch.commission_tier,
       ch.commission_percentage,
       CAST(round(c.invoice_split_commissions_amount * ch.commission_percentage, 2) AS DECIMAL(38,2)) AS commission_amount
FROM commission c LEFT JOIN chosen ch ON c.commission_pk = ch.commission_pk

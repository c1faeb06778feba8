-- uses: commission, stage_config_relationship
-- Secondary recruiters' rate of each primary recruiter's credit, per relationship row.
SELECT c.commission_pk, r.config_commission_relationship_pk, r.primary_recruiter_name, r.secondary_recruiter_name,
       r.secondary_recruiter_email, r.commission_rate,
       CAST(round(CAST(c.invoice_split_commissions_amount AS DECIMAL(28,2)) * CAST(r.commission_rate AS DECIMAL(9,6)), 2) AS DECIMAL(38,2)) AS secondary_amount
FROM commission c JOIN stage_config_relationship r ON r.primary_recruiter_name = c.recruiter_name
WHERE r.secondary_recruiter_name IS NOT NULL AND r.commission_rate IS NOT NULL

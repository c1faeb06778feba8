-- uses: stage_config_bonus, stage_config_commission, stage_config_relationship, stage_config_draw, stage_form_response, stage_form_activity, stage_form_payment, invoice_detail, commission
-- Row counts of the eleven models of a full refresh.
SELECT 'stage_config_bonus' AS model, count(*) AS "rows" FROM stage_config_bonus
UNION ALL
SELECT 'stage_config_commission' AS model, count(*) AS "rows" FROM stage_config_commission
UNION ALL
SELECT 'stage_config_relationship' AS model, count(*) AS "rows" FROM stage_config_relationship
UNION ALL
SELECT 'stage_config_draw' AS model, count(*) AS "rows" FROM stage_config_draw
UNION ALL
SELECT 'stage_form_response' AS model, count(*) AS "rows" FROM stage_form_response
UNION ALL
SELECT 'stage_form_activity' AS model, count(*) AS "rows" FROM stage_form_activity
UNION ALL
SELECT 'stage_form_payment' AS model, count(*) AS "rows" FROM stage_form_payment
UNION ALL
SELECT 'invoice_detail' AS model, count(*) AS "rows" FROM invoice_detail
UNION ALL
SELECT 'commission' AS model, count(*) AS "rows" FROM commission
UNION ALL
SELECT 'commission_payout' AS model, count(*) AS "rows" FROM commission
UNION ALL
SELECT 'dim_date' AS model, count(*) AS "rows" FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY)

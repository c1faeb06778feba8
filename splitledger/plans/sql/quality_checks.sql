-- uses: stage_config_bonus, stage_config_commission, stage_config_relationship, stage_config_draw, stage_form_response, stage_form_activity, stage_form_payment, invoice_detail, commission, dim_date
-- The 24 declared column checks with their failure counts.
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM (
SELECT 'stage_config_bonus' AS model, 'config_bonus_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT config_bonus_pk FROM stage_config_bonus WHERE config_bonus_pk IS NOT NULL GROUP BY config_bonus_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_config_commission' AS model, 'config_commission_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT config_commission_pk FROM stage_config_commission WHERE config_commission_pk IS NOT NULL GROUP BY config_commission_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_config_relationship' AS model, 'config_commission_relationship_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT config_commission_relationship_pk FROM stage_config_relationship WHERE config_commission_relationship_pk IS NOT NULL GROUP BY config_commission_relationship_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_config_draw' AS model, 'config_draw_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT config_draw_pk FROM stage_config_draw WHERE config_draw_pk IS NOT NULL GROUP BY config_draw_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_form_response' AS model, 'form_response_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT form_response_pk FROM stage_form_response WHERE form_response_pk IS NOT NULL GROUP BY form_response_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_form_activity' AS model, 'form_activity_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT form_activity_pk FROM stage_form_activity WHERE form_activity_pk IS NOT NULL GROUP BY form_activity_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_form_payment' AS model, 'form_payment_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT form_payment_pk FROM stage_form_payment WHERE form_payment_pk IS NOT NULL GROUP BY form_payment_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'invoice_detail' AS model, 'invoice_detail_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT invoice_detail_pk FROM invoice_detail WHERE invoice_detail_pk IS NOT NULL GROUP BY invoice_detail_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'commission' AS model, 'commission_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT commission_pk FROM commission WHERE commission_pk IS NOT NULL GROUP BY commission_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'date_day' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'commission_payout' AS model, 'commission_pk' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT commission_pk FROM commission WHERE commission_pk IS NOT NULL GROUP BY commission_pk HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stage_config_bonus', 'config_bonus_pk', 'not_null', (SELECT count(*) FROM stage_config_bonus WHERE config_bonus_pk IS NULL)
UNION ALL
SELECT 'stage_config_commission', 'config_commission_pk', 'not_null', (SELECT count(*) FROM stage_config_commission WHERE config_commission_pk IS NULL)
UNION ALL
SELECT 'stage_config_relationship', 'config_commission_relationship_pk', 'not_null', (SELECT count(*) FROM stage_config_relationship WHERE config_commission_relationship_pk IS NULL)
UNION ALL
SELECT 'stage_config_draw', 'config_draw_pk', 'not_null', (SELECT count(*) FROM stage_config_draw WHERE config_draw_pk IS NULL)
UNION ALL
SELECT 'stage_form_response', 'form_response_pk', 'not_null', (SELECT count(*) FROM stage_form_response WHERE form_response_pk IS NULL)
UNION ALL
SELECT 'stage_form_activity', 'form_activity_pk', 'not_null', (SELECT count(*) FROM stage_form_activity WHERE form_activity_pk IS NULL)
UNION ALL
SELECT 'stage_form_payment', 'form_payment_pk', 'not_null', (SELECT count(*) FROM stage_form_payment WHERE form_payment_pk IS NULL)
UNION ALL
SELECT 'invoice_detail', 'invoice_detail_pk', 'not_null', (SELECT count(*) FROM invoice_detail WHERE invoice_detail_pk IS NULL)
UNION ALL
SELECT 'invoice_detail', 'form_response_pk', 'not_null', (SELECT count(*) FROM invoice_detail WHERE form_response_pk IS NULL)
UNION ALL
SELECT 'commission', 'commission_pk', 'not_null', (SELECT count(*) FROM commission WHERE commission_pk IS NULL)
UNION ALL
SELECT 'dim_date', 'date_day', 'not_null', (SELECT count(*) FROM dim_date WHERE date_day IS NULL)
UNION ALL
SELECT 'commission_payout', 'commission_pk', 'not_null', (SELECT count(*) FROM commission WHERE commission_pk IS NULL)
UNION ALL
SELECT 'commission_payout', 'recruiter_name', 'not_null', (SELECT count(*) FROM commission WHERE recruiter_name IS NULL)
)

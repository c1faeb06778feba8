-- uses: stage_config_bonus, stage_config_commission, stage_config_relationship, stage_config_draw, stage_form_response, stage_form_activity, stage_form_payment, invoice_detail, commission, dim_date
-- Every repeated value of the 11 uniqueness checks.
SELECT 'stage_config_bonus' AS model, 'config_bonus_pk' AS column_name, CAST(config_bonus_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_config_bonus WHERE config_bonus_pk IS NOT NULL GROUP BY config_bonus_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_config_commission' AS model, 'config_commission_pk' AS column_name, CAST(config_commission_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_config_commission WHERE config_commission_pk IS NOT NULL GROUP BY config_commission_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_config_relationship' AS model, 'config_commission_relationship_pk' AS column_name, CAST(config_commission_relationship_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_config_relationship WHERE config_commission_relationship_pk IS NOT NULL GROUP BY config_commission_relationship_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_config_draw' AS model, 'config_draw_pk' AS column_name, CAST(config_draw_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_config_draw WHERE config_draw_pk IS NOT NULL GROUP BY config_draw_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_form_response' AS model, 'form_response_pk' AS column_name, CAST(form_response_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_form_response WHERE form_response_pk IS NOT NULL GROUP BY form_response_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_form_activity' AS model, 'form_activity_pk' AS column_name, CAST(form_activity_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_form_activity WHERE form_activity_pk IS NOT NULL GROUP BY form_activity_pk HAVING count(*) > 1
UNION ALL
SELECT 'stage_form_payment' AS model, 'form_payment_pk' AS column_name, CAST(form_payment_pk AS VARCHAR) AS value, count(*) AS occurrences FROM stage_form_payment WHERE form_payment_pk IS NOT NULL GROUP BY form_payment_pk HAVING count(*) > 1
UNION ALL
SELECT 'invoice_detail' AS model, 'invoice_detail_pk' AS column_name, CAST(invoice_detail_pk AS VARCHAR) AS value, count(*) AS occurrences FROM invoice_detail WHERE invoice_detail_pk IS NOT NULL GROUP BY invoice_detail_pk HAVING count(*) > 1
UNION ALL
SELECT 'commission' AS model, 'commission_pk' AS column_name, CAST(commission_pk AS VARCHAR) AS value, count(*) AS occurrences FROM commission WHERE commission_pk IS NOT NULL GROUP BY commission_pk HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS model, 'date_day' AS column_name, CAST(date_day AS VARCHAR) AS value, count(*) AS occurrences FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1
UNION ALL
SELECT 'commission_payout' AS model, 'commission_pk' AS column_name, CAST(commission_pk AS VARCHAR) AS value, count(*) AS occurrences FROM commission WHERE commission_pk IS NOT NULL GROUP BY commission_pk HAVING count(*) > 1

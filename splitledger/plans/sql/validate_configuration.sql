-- Configuration rows with issues: each issue is one query over the raw tables.
WITH people AS (SELECT DISTINCT primary_employee__name AS name FROM config_commission_relationship),
every AS (
    SELECT 'config_commission_relationship' AS table_name, row_id, primary_employee__name AS name, effective_from,
           CASE WHEN secondary_employee_name IS NULL THEN 0 ELSE coalesce(commission_rate, -1) END AS share FROM config_commission_relationship
    UNION ALL SELECT 'config_commission', row_id, employee_name, effective_from, coalesce(commission_percentage, -1) FROM config_commission
    UNION ALL SELECT 'config_bonus', row_id, employee_name, effective_from, 0 FROM config_bonus
    UNION ALL SELECT 'config_draw', row_id, employee_name, effective_from, 0 FROM config_draw
), plans AS (
    SELECT 'config_bonus' AS table_name, row_id, employee_name, bonus_plan, bonus_start_date AS s, bonus_end_date AS e FROM config_bonus
    UNION ALL SELECT 'config_draw', row_id, employee_name, bonus_plan, draw_start_date, draw_end_date FROM config_draw
), bands AS (
    SELECT row_id, employee_name, effective_from, lower_amount AS l, higher_amount AS h FROM config_commission
), found AS (
    SELECT table_name, row_id, 'no_name' AS issue FROM every
    WHERE name IS NULL OR NOT regexp_matches(name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    UNION ALL SELECT table_name, row_id, 'no_start' FROM every WHERE effective_from IS NULL
    UNION ALL SELECT table_name, row_id, 'bad_rate' FROM every WHERE share < 0 OR share > 1
    UNION ALL SELECT table_name, row_id, 'unknown_name' FROM every
    WHERE table_name <> 'config_commission_relationship' AND name NOT IN (SELECT name FROM people WHERE name IS NOT NULL)
      AND regexp_matches(name, '[^\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    UNION ALL SELECT 'config_commission_relationship', row_id, 'no_hold_days' FROM config_commission_relationship WHERE commission_hold_days IS NULL
    UNION ALL SELECT DISTINCT 'config_commission_relationship', a.row_id, 'same_start'
    FROM config_commission_relationship a JOIN config_commission_relationship b
      ON a.primary_employee__name = b.primary_employee__name AND a.effective_from = b.effective_from AND a.row_id <> b.row_id
    UNION ALL SELECT DISTINCT 'config_commission', a.row_id, 'band_overlap' FROM bands a JOIN bands b
      ON a.employee_name = b.employee_name AND a.effective_from = b.effective_from AND a.row_id <> b.row_id
     AND greatest(a.l, b.l) < least(coalesce(a.h, 1e30), coalesce(b.h, 1e30)) AND a.l IS NOT NULL AND b.l IS NOT NULL
    UNION ALL SELECT 'config_commission', a.row_id, 'band_gap' FROM bands a
    WHERE a.h IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bands b WHERE a.employee_name = b.employee_name
        AND a.effective_from = b.effective_from AND b.l <= a.h AND (b.h IS NULL OR a.h < b.h))
    UNION ALL SELECT table_name, row_id, 'reversed_dates' FROM plans WHERE s > e
    UNION ALL SELECT DISTINCT a.table_name, a.row_id, 'period_overlap' FROM plans a JOIN plans b
      ON a.table_name = b.table_name AND a.employee_name = b.employee_name AND a.bonus_plan = b.bonus_plan AND a.row_id <> b.row_id
     AND a.s <= a.e AND b.s <= b.e AND a.s <= b.e AND b.s <= a.e
)
SELECT f.table_name, f.row_id, any_value(e.name) AS name, list_sort(list(DISTINCT f.issue)) AS issues, CAST(count(DISTINCT f.issue) AS INTEGER) AS issue_count
FROM found f JOIN every e ON e.table_name = f.table_name AND e.row_id = f.row_id
GROUP BY f.table_name, f.row_id

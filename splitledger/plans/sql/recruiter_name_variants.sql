-- Normalized recruiter names typed in two or more distinct raw spellings.
WITH names AS (
    SELECT agreement_job_order_recruiter AS name, false AS in_config FROM form_response
    UNION ALL SELECT account_manager_recruiter, false FROM form_response
    UNION ALL SELECT working_candidate_recruiter, false FROM form_response
    UNION ALL SELECT candidate_ownership_recruiter, false FROM form_response
    UNION ALL SELECT researcher_recruiter, false FROM form_response
    UNION ALL SELECT primary_employee__name, true FROM config_commission_relationship
), normalized AS (
    SELECT name, in_config, lower(regexp_replace(regexp_replace(name, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS normalized_name FROM names WHERE name IS NOT NULL
), spellings AS (
    SELECT normalized_name, name, count(*) AS uses, bool_or(in_config) AS in_config
    FROM normalized WHERE normalized_name <> '' GROUP BY normalized_name, name
)
SELECT normalized_name, list(name ORDER BY name) AS spellings, CAST(sum(uses) AS BIGINT) AS uses,
       bool_or(in_config) AS in_config
FROM spellings GROUP BY normalized_name HAVING count(*) >= 2

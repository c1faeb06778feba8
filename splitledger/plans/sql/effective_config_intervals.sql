-- uses: stage_config_relationship
-- Validity intervals [valid_from, valid_to) of relationship rows per exact name.
WITH intervals AS (
    SELECT config_commission_relationship_pk, primary_recruiter_name, primary_recruiter_email,
           effective_from AS valid_from,
           CASE WHEN effective_from IS NOT NULL THEN (
               SELECT min(o.effective_from) FROM stage_config_relationship o
               WHERE o.primary_recruiter_name = r.primary_recruiter_name AND o.effective_from > r.effective_from)
           END AS valid_to,
           coalesce(effective_from IS NOT NULL AND (
               SELECT count(*) FROM stage_config_relationship o
               WHERE o.primary_recruiter_name = r.primary_recruiter_name AND o.effective_from = r.effective_from) > 1,
               false) AS conflict,
           source_row_number
    FROM stage_config_relationship r
)
SELECT config_commission_relationship_pk, primary_recruiter_name, primary_recruiter_email, valid_from, valid_to,
       conflict
FROM intervals

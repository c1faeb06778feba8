-- Each distinct ownership-share text, its parsed fraction and junk flag.
SELECT candidate_ownership_percentage AS share_text, CASE WHEN regexp_matches(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(TRY_CAST(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6)) END AS parsed,
       candidate_ownership_percentage IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(TRY_CAST(regexp_replace(candidate_ownership_percentage, '[^0-9.\-]', '', 'g') AS DECIMAL(38,8)) * 0.01 AS DECIMAL(9,6)) END) IS NULL AS unreadable,
       count(*) AS "rows"
FROM form_response GROUP BY candidate_ownership_percentage

-- Mentions, distinct submissions and first/last time per bonus month and
-- recipient, over staged activity rows (after 2026-01-01 00:00:00).
WITH pieces AS (
    SELECT row_id, "timestamp", activity_bonus_month,
           regexp_replace(unnest(string_split(activity_bonus_recipient_s__, ',')),
               '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
               AS recipient
    FROM form_activity
    WHERE activity_bonus_recipient_s__ IS NOT NULL AND "timestamp" > TIMESTAMP '2026-01-01 00:00:00'
)
SELECT activity_bonus_month, recipient AS activity_bonus_recipient, count(*) AS mentions,
       count(DISTINCT row_id) AS submissions, min("timestamp") AS first_named, max("timestamp") AS last_named
FROM pieces GROUP BY 1, 2

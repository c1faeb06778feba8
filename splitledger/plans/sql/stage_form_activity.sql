-- Staged activity-bonus recipients: one row per submission and comma-separated
-- piece (stripped of Unicode white space), numbered by (row_id, position),
-- kept when submitted after 2026-01-01 00:00:00.
WITH pieces AS (
    SELECT row_id, "timestamp", email_address, activity_bonus_month,
           unnest(string_split(activity_bonus_recipient_s__, ',')) AS piece,
           generate_subscripts(string_split(activity_bonus_recipient_s__, ','), 1) AS pos
    FROM form_activity
    WHERE activity_bonus_recipient_s__ IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id, pos) AS source_row_number FROM pieces
)
SELECT md5('form_activity-' || CAST(source_row_number AS VARCHAR)) AS form_activity_pk,
       "timestamp" AS last_modified, email_address AS last_modified_by, activity_bonus_month,
       regexp_replace(piece, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS activity_bonus_recipient,
       'form_activity' AS source_key, source_row_number
FROM numbered
WHERE "timestamp" > TIMESTAMP '2026-01-01 00:00:00'

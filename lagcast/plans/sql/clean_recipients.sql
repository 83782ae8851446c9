-- One normalised, well-formed address per series with its first recipient.
WITH r AS (
    SELECT recipient_id, series_id, display_name,
           lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email
    FROM recipients
)
SELECT series_id, email, min(recipient_id) AS recipient_id,
       arg_min(display_name, recipient_id) AS display_name
FROM r
WHERE series_id IS NOT NULL AND email IS NOT NULL AND email <> ''
  AND regexp_full_match(email, '[^@\s]+@[^@\s]+')
GROUP BY series_id, email

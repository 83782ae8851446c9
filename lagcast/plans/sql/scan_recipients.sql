-- The recipient list as stored.
SELECT recipient_id, series_id, email FROM recipients

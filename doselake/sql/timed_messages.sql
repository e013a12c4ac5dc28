-- The message records that have a doser and a time.
SELECT * FROM message_records WHERE doser IS NOT NULL AND logged_at IS NOT NULL

-- The cleaned readers snapshot.
SELECT * EXCLUDE (feed_id, changed_at) FROM $cleaned_user_rows WHERE feed_id IS NULL

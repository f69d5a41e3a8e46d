-- The cleaned catalogue snapshot.
SELECT * EXCLUDE (feed_id, changed_at) FROM $cleaned_book_rows WHERE feed_id IS NULL

-- The books table, without its load time.
SELECT * EXCLUDE (feed_id, changed_at) REPLACE (year::BIGINT AS year)
FROM $bucketed_book_rows
WHERE feed_id IS NULL

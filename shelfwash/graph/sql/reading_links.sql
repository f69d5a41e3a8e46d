-- The distinct pairs of a reader and a book.
SELECT DISTINCT user_id, isbn FROM raw_ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL

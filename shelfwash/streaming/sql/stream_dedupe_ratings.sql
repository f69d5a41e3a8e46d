-- Each dated rating once.
SELECT DISTINCT user_id, isbn, book_rating, rated_at FROM rating_feed WHERE rated_at IS NOT NULL

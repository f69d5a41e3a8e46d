-- The ratings as they are staged.
SELECT user_id, nullif(isbn, '') AS isbn, book_rating FROM raw_ratings

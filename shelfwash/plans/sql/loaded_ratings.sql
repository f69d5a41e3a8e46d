-- The ratings table, without its load time.
SELECT user_id, isbn, book_rating::BIGINT AS book_rating FROM $cleaned_ratings

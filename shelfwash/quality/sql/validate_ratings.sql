-- The rejected ratings, each with the first reason.
SELECT *, CASE
    WHEN user_id IS NULL OR coalesce(isbn, '') = '' THEN 'missing_key'
    WHEN book_rating IS NULL OR book_rating NOT BETWEEN 0 AND 10 THEN 'bad_rating'
    WHEN NOT EXISTS (FROM raw_users AS u WHERE u.user_id = r.user_id) THEN 'unknown_user'
    WHEN NOT EXISTS (FROM raw_books AS b WHERE b.isbn = r.isbn) THEN 'unknown_book'
END AS reason
FROM raw_ratings AS r
WHERE reason IS NOT NULL

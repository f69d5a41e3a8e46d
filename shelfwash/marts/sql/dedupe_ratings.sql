-- One rating per reader and book.
SELECT
    user_id,
    isbn,
    max(book_rating) FILTER (book_rating BETWEEN 0 AND 10) AS book_rating,
    count(*) AS copies,
    count(DISTINCT book_rating) > 1 AS conflicting
FROM raw_ratings
WHERE user_id IS NOT NULL AND isbn IS NOT NULL
GROUP BY user_id, isbn

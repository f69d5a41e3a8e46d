-- Every rating with its book's and its reader's attributes.
SELECT
    user_id, isbn, book_rating, title, author, year, publisher, age, age_anomaly, country,
    books.isbn IS NOT NULL AS book_found,
    users.user_id IS NOT NULL AS user_found
FROM raw_ratings
LEFT JOIN $book_dimension AS books USING (isbn)
LEFT JOIN $user_dimension AS users USING (user_id)

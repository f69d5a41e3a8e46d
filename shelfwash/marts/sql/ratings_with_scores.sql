-- Every rating with its score, null if it is an unscored read or out of range.
SELECT *, if(book_rating BETWEEN 1 AND 10, book_rating, NULL) AS score FROM raw_ratings

-- Every reader's activity, mean score and favourite author.
WITH activity AS (
    SELECT user_id, count(DISTINCT isbn) AS books, count(score) AS scores, avg(score) AS mean_score
    FROM $ratings_with_scores GROUP BY user_id
),
favourites AS (
    SELECT user_id, author, count(*) AS by_author
    FROM $reading_links JOIN $book_dimension USING (isbn)
    WHERE author IS NOT NULL
    GROUP BY user_id, author
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, author) = 1
)
SELECT
    user_id, country, age,
    coalesce(books, 0) AS books, coalesce(scores, 0) AS scores, mean_score,
    author AS favourite_author, coalesce(by_author, 0) AS favourite_books
FROM $user_dimension
LEFT JOIN activity USING (user_id)
LEFT JOIN favourites USING (user_id)

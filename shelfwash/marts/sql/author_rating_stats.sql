-- Each author's books, ratings, readers, mean score and most rated book.
WITH rated AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS times FROM $ratings_with_scores)
SELECT
    author,
    count(DISTINCT isbn) AS books,
    count(DISTINCT rated.isbn) AS rated_books,
    count(rated.isbn) AS ratings,
    count(DISTINCT user_id) AS readers,
    avg(score) AS mean_score,
    first(rated.isbn ORDER BY times DESC, rated.isbn) AS top_isbn
FROM $book_dimension LEFT JOIN rated USING (isbn)
WHERE author IS NOT NULL
GROUP BY author

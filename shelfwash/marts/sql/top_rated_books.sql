-- The hundred catalogue books with the best damped mean.
WITH scored AS (FROM $ratings_with_scores WHERE score IS NOT NULL),
rated AS (
    SELECT
        isbn, title, author, count(*) AS scores, avg(score) AS mean_score,
        (sum(score) + 10 * (SELECT avg(score) FROM scored)) / (count(*) + 10) AS weighted_score
    FROM scored JOIN $book_dimension USING (isbn)
    GROUP BY isbn, title, author
)
SELECT (row_number() OVER (ORDER BY weighted_score DESC, isbn))::INT AS position, *
FROM rated
QUALIFY position <= 100

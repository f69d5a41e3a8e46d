-- Each publisher's books per decade, with their share, rank and change.
WITH output AS (
    SELECT publisher, year // 10 * 10 AS decade, count(*) AS books
    FROM $book_dimension
    WHERE publisher IS NOT NULL AND year BETWEEN 1800 AND 2029
    GROUP BY ALL
)
SELECT
    own.*,
    own.books / sum(own.books) OVER (PARTITION BY own.decade) AS share,
    (rank() OVER (PARTITION BY own.decade ORDER BY own.books DESC))::INT AS decade_rank,
    own.books - coalesce(earlier.books, 0) AS books_change
FROM output AS own
LEFT JOIN output AS earlier
    ON earlier.publisher = own.publisher AND earlier.decade = own.decade - 10

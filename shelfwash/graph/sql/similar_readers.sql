-- The pairs of active readers whose shelves overlap by a third or more.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS books FROM $reading_links QUALIFY books >= 5
)
SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_books,
    count(*) / (a.books + b.books - count(*)) AS similarity
FROM links AS a JOIN links AS b ON a.isbn = b.isbn AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.books, b.books
HAVING 3 * count(*) >= a.books + b.books - count(*)

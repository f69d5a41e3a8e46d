-- Every ordered pair of books with two or more readers in common, and both audiences.
WITH links AS (SELECT *, count(*) OVER (PARTITION BY isbn) AS readers FROM $reading_links)
SELECT
    a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS shared_readers,
    a.readers AS readers_a, b.readers AS readers_b
FROM links AS a JOIN links AS b ON a.user_id = b.user_id AND a.isbn <> b.isbn
GROUP BY ALL
HAVING count(*) >= 2

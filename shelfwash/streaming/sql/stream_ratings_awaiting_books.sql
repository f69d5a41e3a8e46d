-- Each rating of an unlisted book, judged by when that book was first delivered.
WITH first_books AS (
    FROM book_feed QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY landed_at, feed_id) = 1
),
waits AS (
    SELECT
        rating.feed_id, isbn, book.feed_id AS book_id,
        epoch(book.landed_at) - epoch(rating.landed_at) AS waited
    FROM rating_feed AS rating
    ANTI JOIN raw_books USING (isbn)
    LEFT JOIN first_books AS book USING (isbn)
    WHERE isbn IS NOT NULL
)
SELECT
    feed_id,
    isbn,
    CASE WHEN waited <= 0 THEN 'known' WHEN waited <= 72 * 3600 THEN 'resolved' ELSE 'orphan' END
        AS status,
    if(status <> 'orphan', book_id, NULL) AS book_feed_id,
    if(status <> 'orphan', floor(greatest(waited, 0))::BIGINT, NULL) AS wait_seconds
FROM waits

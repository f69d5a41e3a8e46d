-- Each reader and book's latest delivered rating, or else their greatest in the snapshot.
WITH stored AS (
    SELECT user_id, isbn, max(book_rating) AS book_rating
    FROM raw_ratings WHERE book_rating BETWEEN 0 AND 10 GROUP BY ALL
),
latest AS (
    FROM rating_feed WHERE book_rating BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, feed_id DESC) = 1
)
SELECT
    user_id,
    isbn,
    coalesce(latest.book_rating, stored.book_rating) AS book_rating,
    rated_at,
    CASE
        WHEN feed_id IS NULL THEN 'kept'
        WHEN stored.book_rating IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS origin
FROM stored FULL JOIN latest USING (user_id, isbn)
WHERE user_id IS NOT NULL AND isbn IS NOT NULL

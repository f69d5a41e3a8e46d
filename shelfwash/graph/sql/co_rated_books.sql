-- The pairs of books with three or more readers in common, and their lift.
SELECT
    *,
    shared_readers * (SELECT count(DISTINCT user_id) FROM $reading_links) / (readers_a * readers_b)
        AS lift
FROM $book_pairs
WHERE isbn_a < isbn_b AND shared_readers >= 3

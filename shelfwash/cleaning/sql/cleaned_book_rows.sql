-- The cleaned books of the snapshot, with a null feed_id, and of the feed.
SELECT
    feed_id, isbn, after_white_space AS title, author, typed_year AS year, publisher,
    image_url_small, image_url_medium, image_url_large, changed_at
FROM $book_cleaning_steps

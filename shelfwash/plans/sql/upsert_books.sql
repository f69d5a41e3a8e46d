-- Each book's latest change, or its snapshot row if it has none.
SELECT
    isbn, title, author, year::BIGINT AS year, publisher,
    image_url_small, image_url_medium, image_url_large,
    CASE WHEN year < 1800 THEN 0 WHEN year >= 2030 THEN 24 ELSE (year - 1800) // 10 + 1 END::BIGINT
        AS year_bucket,
    feed_id
FROM (FROM $book_dimension UNION ALL BY NAME FROM $cleaned_book_rows WHERE feed_id IS NOT NULL)
WHERE isbn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY changed_at DESC, feed_id DESC) = 1

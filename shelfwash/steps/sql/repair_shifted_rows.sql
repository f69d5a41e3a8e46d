-- The catalogue with only its shifted rows repaired.
SELECT isbn, title, author, year, publisher, COLUMNS('image_url')
FROM $repaired_book_rows
WHERE feed_id IS NULL

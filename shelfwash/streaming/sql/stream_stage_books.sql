-- Every delivered book, cleaned, with its decade's partition.
FROM $bucketed_book_rows WHERE feed_id IS NOT NULL

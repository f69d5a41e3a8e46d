-- The first ten raw books in the order of all their columns.
FROM raw_books ORDER BY ALL LIMIT 10

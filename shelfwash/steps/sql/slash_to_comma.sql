-- Each title with commas for slashes.
SELECT isbn, title, replace(title, '/', ', ') AS new_title FROM raw_books

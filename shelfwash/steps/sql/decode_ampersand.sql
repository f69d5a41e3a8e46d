-- Each title with its ampersands decoded.
SELECT isbn, title, replace(title, '&amp;', '&') AS new_title FROM raw_books

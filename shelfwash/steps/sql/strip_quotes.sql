-- Each title without backslashes and double quotes.
SELECT isbn, title, regexp_replace(title, '[\\"]', '', 'g') AS new_title FROM raw_books
